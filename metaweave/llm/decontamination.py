"""Passages of benchmark items in training documents, found by winnowing.

A window is ``WINDOW`` consecutive words of an item; a shorter item is one
window. Of each window, in documents and items alike, only the smallest hash of
its runs of ``GRAM`` words is kept. Equal windows have equal smallest hashes, so
joining on them finds every shared span of at least a window. Each hit is then
checked word by word, and hits that overlap join into the whole shared span.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaweave.llm import words
from metaweave.session import cut_lineage

WINDOW = 10
GRAM = 5

#: Windows of items that are broadcast at once (some 300 bytes each). A larger benchmark is matched in several blocks.
BLOCK_WINDOWS = 200_000


def contaminated(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", item_column: str = "item_id", window: int = WINDOW
) -> DataFrame:
    """How much of each document stands in items of the benchmark.

    Both tables have a ``text``. A-Z are lower-cased; words are runs of letters,
    digits and characters beyond ASCII. Returns one row for each id with
    ``doc_id``, ``n_words``, ``n_hit`` (words inside a window of an item) and
    ``items`` (the ids, as sorted strings, of items with a window in the document).
    Rows that share an id, null included, are reported as one document: its words are
    those of the longest row, its hits those of any. Null and empty texts have no
    words; items without words or id match nothing.
    """
    items = cut_lineage(_item_windows(benchmark, item_column, window))
    sizes = [(r["size"], r["count"]) for r in items.groupBy("size").count().collect()]
    cut = documents.select(
        F.col(id_column).alias("doc_id"), words.pieces(words.ascii_lower(F.col("text")), words.PUNCTUATION).alias("words")
    ).select("doc_id", "words", words.first_word(F.col("words")).alias("first"), words.last_word(F.col("words")).alias("last"))
    found = []
    for size, count in sizes or [(window, 0)]:
        blocks = -(-count // BLOCK_WINDOWS) or 1
        for block in range(blocks):
            part = items.where((F.col("size") == size) & (F.pmod(F.xxhash64("item", "item_words"), F.lit(blocks)) == block))
            found.append(_matches(cut, part.drop("size"), size, with_totals=not found))
    hits = F.array_sort(F.collect_set(F.when(F.col("item").isNotNull(), F.struct("start", "end"))))
    return (
        reduce(DataFrame.unionByName, found)
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), hits.alias("hits"), F.array_sort(F.collect_set("item")).alias("items"))
        .select("doc_id", "n_words", _covered(F.col("hits")).alias("n_hit"), "items")
    )


def _item_windows(benchmark: DataFrame, item_column: str, window: int) -> DataFrame:
    """Every window of every item: its words, their number and the smallest hash."""
    cut = benchmark.select(
        F.col(item_column).cast("string").alias("item"),
        words.pieces(words.ascii_lower(F.col("text")), words.PUNCTUATION).alias("words"),
    ).select("item", "words", words.first_word(F.col("words")).alias("first"), words.last_word(F.col("words")).alias("last"))
    sized = cut.where("item is not null and last >= first").withColumn(
        "size", F.least(F.col("last") - F.col("first") + 1, F.lit(window))
    )
    starts = sized.select("item", "words", "size", F.explode(F.expr("sequence(first, last - size + 1)")).alias("start"))
    windows = starts.select("item", "size", F.expr("slice(words, start + 1, size)").alias("item_words")).distinct()
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]
    prints = [
        _with_print(windows.where(F.col("size") == n).withColumn("start", F.lit(0)), "item_words", n).drop("start") for n in sizes
    ]
    return reduce(DataFrame.unionByName, prints, _with_print(windows.where("false").withColumn("start", F.lit(0)), "item_words", 1).drop("start"))


def _matches(cut: DataFrame, items: DataFrame, size: int, with_totals: bool) -> DataFrame:
    """Windows of documents that stand in an item; with totals, also a row with the number of words of each document."""
    begin = F.expr(f"if(last - {size - 1} >= first, sequence(first, last - {size - 1}), array())")
    if with_totals:
        begin = F.concat(F.array(F.lit(-1)), begin)
    windows = _with_print(cut.select("doc_id", "words", "first", "last", F.explode(begin).alias("start")), "words", size)
    total = F.when(F.col("start") < 0, F.greatest(F.col("last") - F.col("first") + 1, F.lit(0)).cast("long"))
    end = F.col("start") + size
    same = F.slice("words", F.greatest(F.col("start"), F.lit(0)) + 1, F.lit(size)) == F.col("item_words")
    return (
        windows.join(F.broadcast(items), "print", "left" if with_totals else "inner")
        .where((F.col("start") < 0) | same)
        .select("doc_id", total.alias("n_words"), "start", end.alias("end"), F.when(F.col("start") >= 0, F.col("item")).alias("item"))
    )


def _with_print(windows: DataFrame, column: str, size: int) -> DataFrame:
    """With ``print``, the smallest hash of the runs of ``GRAM`` words among the ``size`` words from ``start`` on."""
    gram, rest = min(GRAM, size), windows.columns
    # Hashes of single words are columns of their own, so that each is computed once a window.
    single = windows.select(*rest, *(F.xxhash64(F.get(column, F.col("start") + i)).alias(f"word_{i}") for i in range(size)))

    def turned(name: str, by: int) -> Column:
        x = F.col(name)
        return x if by == 0 else F.shiftleft(x, by).bitwiseXOR(F.shiftrightunsigned(x, 64 - by))

    grams = [reduce(Column.bitwiseXOR, (turned(f"word_{i + j}", 11 * j) for j in range(gram))) for i in range(size - gram + 1)]
    return single.select(*rest, (F.least(*grams) if len(grams) > 1 else grams[0]).alias("print"))


def _covered(hits: Column) -> Column:
    """The number of positions inside sorted intervals, overlaps counted once."""
    start = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("end"))
    return F.aggregate(
        hits,
        start,
        lambda seen, hit: F.struct(
            (seen["sum"] + F.greatest(hit["end"] - F.greatest(hit["start"], seen["end"]), F.lit(0))).alias("sum"),
            F.greatest(seen["end"], hit["end"]).alias("end"),
        ),
        lambda seen: seen["sum"].cast("long"),
    )
