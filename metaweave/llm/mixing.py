"""Mixing the sources of a corpus to target weights.

Each source has a budget of words. Every document has a number that a hash of
its id gives, and a source takes the documents below a threshold. The threshold is
found in histograms: words are summed by source and range of numbers, the range in
which the budget runs out is split further, and only that one. No documents are
sorted, and a larger budget takes all that a smaller one takes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaweave.llm import words
from metaweave.session import cut_lineage

#: Documents have numbers below 2**63; each pass resolves 12 more bits.
SHIFTS = (51, 39, 27, 15, 3, 0)

#: Documents of over this share of their source are drawn first, one by one, so that the rest evens them out.
LARGE = 1 / 256

#: Tasks over which the documents of one source can be spread in a join.
SPREAD = 64


def mix(documents: DataFrame, weights: DataFrame, share: float, most: float = 2.0, id_column: str = "doc_id") -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``weights`` has one row for each ``source`` (null may be one) with a ``weight``
    above 0; documents of other sources are left out. The mix has ``share`` times all
    words of its sources, dealt by weight. No source gives more than ``most`` times
    its words; what it can't give is dealt to the others by weight.

    Returns ``doc_id``, ``size`` (words of the text), ``source_size``, ``target``,
    ``taken``, the words it takes with repeats counted, and ``copies``, how often it
    takes the document. Rows that share an id
    are documents of their own. Texts that are null or empty have size 0.
    """
    sized = documents.select(
        F.col(id_column).alias("doc_id"),
        "source",
        words.word_count(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.lit("mix")), 1).alias("number"),
    )
    sized = cut_lineage(sized)
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = cut_lineage(
        targets.withColumn("copies", copies).withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
    )
    joined = cut_lineage(_with_source(sized, targets))
    is_large = F.col("size") > LARGE * F.col("source_size")
    drawn = _draw_large(joined.where(is_large))
    given = drawn.groupBy("source").agg(F.sum(F.col("size") * F.col("extra")).alias("given"))
    budgets = _with_source(targets.select("source", "rest"), given, "left").select(
        "source", (F.col("rest") - F.coalesce("given", F.lit(0))).alias("budget")
    )
    cuts = thresholds(joined.where(~is_large).select("source", "size", "number"), budgets)
    rest = _with_source(joined.where(~is_large), cuts, "left").withColumn("extra", F.coalesce((F.col("number") < F.col("cut")).cast("int"), F.lit(0)))
    times = (F.col("copies") + F.col("extra")).cast("int")
    return drawn.unionByName(rest.drop("cut")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), times.alias("copies")
    )


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """``target``, the words each source gives, beside ``source`` and ``source_size``.

    Works on one row per source. In the order of how soon sources reach their
    limit, each gets its limit as long as an even deal of the remainder would exceed it.
    """
    limit = F.col("source_size") * F.lit(most)
    by_limit = Window.partitionBy().orderBy("full_at", "source")
    everything = Window.partitionBy()
    level = (F.col("total") - F.col("limits_before")) / F.col("weights_from")
    return (
        _with_source(sizes, weights)
        .withColumn("limit", limit)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("limits_before", F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("weights_from", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .fillna(0, ["limits_before"])
        .withColumn("level", F.min(F.when(level < F.col("full_at"), F.struct("full_at", level.alias("level")))).over(everything)["level"])
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
    )


def thresholds(documents: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each ``source`` the ``cut`` below which its documents' words come nearest to its ``budget``.

    ``documents`` has ``source``, ``size`` and ``number``.
    """
    prefix, shift_before = F.lit(0).cast("long"), 63
    open_ones = budgets.select("source", "budget", prefix.alias("prefix"), F.lit(0).cast("long").alias("before"))
    whole = []
    for shift in SHIFTS:
        own = F.lit(True) if shift_before == 63 else F.shiftrightunsigned("number", shift_before) == F.col("prefix")
        buckets = (
            _with_source(documents, open_ones)
            .where(own)
            .groupBy("source", "budget", "before", F.shiftrightunsigned("number", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.min("number").alias("low"), F.max("number").alias("high"))
        )
        # At most 4,096 buckets a source.
        up_to = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        filled = buckets.withColumn("after", F.col("before") + up_to)
        at = F.min(F.when(F.col("after") >= F.col("budget"), F.struct("bucket", "after", "words", "low", "high")))
        open_ones = cut_lineage(
            filled.groupBy("source", "budget")
            .agg(at.alias("at"))
            .select("source", "budget", F.col("at.bucket").alias("prefix"), (F.col("at.after") - F.col("at.words")).alias("before"), "at.words", "at.low", "at.high")
        )
        # A source whose documents all fit has no bucket in which its budget runs out. It needs no further pass.
        whole.append(open_ones.where("prefix is null").select("source", F.lit((1 << 63) - 1).alias("cut")))
        open_ones = open_ones.where("prefix is not null")
        shift_before = shift
        if open_ones.where("low < high").isEmpty():
            break
    nearer = F.col("budget") - F.col("before") > F.col("words") / 2
    cuts = open_ones.select("source", (F.col("low") + nearer.cast("long")).alias("cut"))
    return reduce(DataFrame.unionByName, whole, cuts)


def _draw_large(documents: DataFrame) -> DataFrame:
    """``extra`` is 1 for large documents drawn at the rate of their source, as many as fit in the order of their numbers.

    At a rate over a half, those to leave out are drawn in the same way. A source has
    under ``1 / LARGE`` large documents, so they are handled in one row.
    """
    columns = [c for c in documents.columns if c != "source"]
    rate = F.max(F.col("rest") / F.col("source_size"))
    out_of = rate > 0.5
    budget = F.when(out_of, 1 - rate).otherwise(rate) * F.sum("size")
    listed = documents.groupBy("source").agg(
        F.array_sort(F.collect_list(F.struct("number", *(c for c in columns if c != "number")))).alias("rows"), budget.alias("budget"), out_of.alias("out_of")
    )

    def take(seen: Column, row: Column) -> Column:
        fits = row["size"] <= seen["left"]
        out = F.struct(*(row[c].alias(c) for c in columns), (fits != F.col("out_of")).cast("int").alias("extra"))
        return F.struct(
            F.when(fits, seen["left"] - row["size"]).otherwise(seen["left"]).alias("left"), F.concat(seen["out"], F.array(out)).alias("out")
        )

    kinds = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in documents.schema if f.name != "source")
    start = F.struct(F.col("budget").alias("left"), F.array().cast(f"array<struct<{kinds}, extra: int>>").alias("out"))
    return listed.select("source", F.inline(F.aggregate("rows", start, take, lambda seen: seen["out"])))


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Joined by source, where null is a source like others; ``right`` has one row per source.

    Documents, which have a ``number``, are spread over ``SPREAD`` copies of their
    source's row, so a source with much of the corpus is not joined in one task.
    """
    renamed = right.withColumnRenamed("source", "same_source")
    same = left.source.eqNullSafe(renamed.same_source)
    if "number" in left.columns:
        renamed = renamed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        same = left.source.eqNullSafe(renamed.same_source) & (F.pmod(left.number, F.lit(SPREAD)) == renamed.copy)
    return left.join(renamed, same, how).drop("same_source", "copy")


def rotating_weights(documents: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weights for ``mix``: sources in code point order, null last, get those of ``cycle`` in turn."""
    place = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last())) - 1
    weight: Column = F.get(F.array(*(F.lit(float(w)) for w in cycle)), (place % len(cycle)).cast("int"))
    return documents.select("source").distinct().withColumn("weight", weight)
