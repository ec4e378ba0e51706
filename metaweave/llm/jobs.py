"""The operators of this package applied to a folder of corpus tables.

Each job takes a session and the folder that holds ``documents.parquet`` and,
where the job needs them, ``labels.parquet`` and ``benchmark.parquet``. It reads
whole tables and whole texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metaweave.llm import (
    credentials,
    decontamination,
    embeddings,
    filter_audit,
    language_id,
    language_model,
    licenses,
    mixing,
    near_duplicates,
    phrases,
    quality,
    sampling,
    toxicity,
    weighted_minhash,
    words,
)
from metaweave.session import cut_lineage


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is kept out of training."""
    documents = table(spark, folder, "documents")
    held_out = sampling.in_fold("doc_id", 4, 2)
    model = language_id.fit(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each sure kind, a digest of their places, and all spans."""
    found = table(spark, folder, "documents").select("doc_id", credentials.secrets(F.col("text")).alias("spans"))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    kinds = [p.kind for p in credentials.STRONG]
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(joined(of_kind(*kinds)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, half as large again as the corpus, takes of every document."""
    documents = table(spark, folder, "documents")
    return mixing.mix(documents, mixing.rotating_weights(documents, (3, 1, 2)), share=1.5, most=2.0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark, and a digest of the items they are from."""
    found = decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited text has its last third replaced by the start of the next document, in
    descending order of id; the first follows the last.
    """
    documents = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    following = _following(documents.select("doc_id", F.length("text").cast("long").alias("n_chars")))
    replaced = F.floor(F.col("n_chars") / 3).cast("int")
    starts = documents.join(following.select(F.col("doc_id").alias("of"), F.col("next_id").alias("doc_id"), "n_chars"), "doc_id").select(
        F.col("of").alias("doc_id"), "n_chars", F.substring(F.col("text"), F.lit(1), replaced).alias("start")
    )
    edited = documents.join(starts, "doc_id").select(
        "doc_id", "text", F.concat(F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - replaced).cast("int")), "start").alias("edited")
    )
    both = edited.select("doc_id", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    prints = weighted_minhash.fingerprints(both, ["doc_id", "version"])
    digests = edited.select("doc_id", F.sha2("edited", 256).alias("edited_sha256"))
    own, changed = (F.max(F.when(F.col("version") == v, F.col("fingerprint"))) for v in (0, 1))
    pairs = prints.groupBy("doc_id").agg(own.alias("fingerprint"), changed.alias("edited_fingerprint")).join(digests, "doc_id")
    pairs = cut_lineage(pairs)
    after = pairs.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return (
        pairs.join(following, "doc_id")
        .join(after, "next_id")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            weighted_minhash.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            weighted_minhash.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )


def _following(ids: DataFrame) -> DataFrame:
    """With ``next_id``, the next smaller ``doc_id``; the smallest is followed by the largest.

    Ranges of ids are ordered in tasks of their own; then only the first id of each range is needed.
    """
    parts = ids.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ranges = cut_lineage(ids.repartitionByRange(int(parts), F.desc("doc_id")).withColumn("part", F.spark_partition_id()))
    firsts = ranges.groupBy("part").agg(F.max("doc_id").alias("first"))
    one_by_one, whole = Window.partitionBy().orderBy("part"), Window.partitionBy()
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(one_by_one), F.max("first").over(whole)).alias("first_after"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    ordered = ranges.withColumn("inside", inside).join(firsts, "part")
    return cut_lineage(ordered.select("doc_id", "n_chars", F.coalesce("inside", "first_after").alias("next_id")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether to select it.

    The ratings make three grades: 0 for poor texts, 1 for good texts with toxic
    language, 2 for other good texts. Documents that more likely than not have at
    least grade 1 are selected.
    """
    documents = table(spark, folder, "documents")
    grades = table(spark, folder, "labels").where("quality is not null").select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade")
    )
    model = quality.fit(sampling.with_labels(documents, grades, "grade"))
    found = documents.select("doc_id", quality.grade(F.col("text"), model).alias("found"))
    tail = F.coalesce(F.get("found.tails", F.lit(0)), F.lit(0.0))
    return found.select("doc_id", F.col("found.expected").alias("expected_grade"), tail.alias("good"), (tail >= 0.5).alias("selected"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the documents is kept out of training."""
    documents = table(spark, folder, "documents")
    held_out = sampling.in_fold("doc_id", 5, 0)
    languages = language_id.fit(documents.where(~held_out))
    labels = table(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    # The texts are moved once; sorting them as well would need as much room again.
    rated = documents.where(~held_out).select("doc_id", "text").join(labels.hint("shuffle_hash"), "doc_id")
    language = language_id.identify(F.col("text"), languages)["lang"]
    model = toxicity.fit(rated, language)
    return documents.select(
        "doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), language, model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that each document is, or holds as a paragraph or line."""
    return licenses.find_licenses(table(spark, folder, "documents"), licenses.known_licenses(spark))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the documents is kept out of training."""
    documents = table(spark, folder, "documents")
    held_out = sampling.in_fold("doc_id", 10, 0)
    scored = language_model.score_documents(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove of each language's documents in each of their 120 orders.

    The filters, by letter, drop documents that (A) have under 200 words, (B) repeat more
    than half of their words, (C) are in capitals for more than 3 % of their characters,
    (D) hold a symbol of markup or code, or (E) repeat the text of a document with a
    smaller id. Documents without a language form a part of their own, with an empty name.
    """
    text = F.coalesce("text", F.lit(""))
    cut = table(spark, folder, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), words.pieces(text, words.SPACES).alias("pieces")
    )
    n_words = F.greatest(words.last_word(F.col("pieces")) - words.first_word(F.col("pieces")) + 1, F.lit(0))
    distinct = F.size(F.array_distinct("pieces")) - F.array_contains("pieces", "").cast("int")
    capitals = F.length("text") - F.length(F.translate("text", string.ascii_uppercase, ""))
    # Only short rows go on, so texts are read once and never shuffled.
    documents = cut_lineage(
        cut.select(
            "doc_id",
            "part",
            (n_words < 200).alias("short"),
            (100 * distinct < 50 * n_words).alias("repetitive"),
            (100 * capitals > 3 * F.length("text")).alias("capitals"),
            F.col("text").rlike("[#$%&*|]").alias("symbols"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    ratings = table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("is_toxic")
    )
    rated = filter_audit.with_repeats(documents, "digest").join(ratings, "doc_id", "left")
    filters = {"A": "short", "B": "repetitive", "C": "capitals", "D": "symbols", "E": "repeated"}
    return filter_audit.filter_steps(
        rated,
        {letter: F.col(column) for letter, column in filters.items()},
        F.col("part"),
        {"good_lost": F.col("good"), "toxic_lost": F.col("is_toxic")},
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words of each language whose words belong together most."""
    return phrases.collocations(table(spark, folder, "documents"), most_words=3, least=10, top=2000)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings, with a cosine of 0.98 or more, among those of each label."""
    return embeddings.near_duplicates(table(spark, folder, "embeddings"), least=0.98)
