"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the corpus tables. All but the last return documents with the columns
they got. Each row is a document of its own, whether or not it has an id or shares it;
only the mix takes rows that share an id together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaweave.llm import credentials, decontamination, language_id, mixing, near_duplicates, words
from metaweave.session import checkpoint_folder, landed_copy


def _with_keys(docs: DataFrame) -> DataFrame:
    """``row_key``, which no two rows share, and the documents in ``doc``, where no name clashes.

    Written, so that a row keeps its key whenever it is read.
    """
    return landed_copy(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("doc")))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; those without a letter or of unclear language go."""
    return docs.where(language_id.identify(F.col("text"), language_id.fit(docs))["accepted"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    keyed = _with_keys(docs)
    # Rows without an id come after all others.
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row_key")
    groups = near_duplicates.near_duplicates(keyed.select(order.alias("place"), "doc.text"), shingle_words=4, max_bits=4, id_column="place")
    copies = groups.where("doc_id.row_key != component_id.row_key").select("doc_id.row_key")
    return keyed.join(copies, "row_key", "left_anti").select("doc.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark.

    An item shorter than a passage, such as "yes", stands in many texts by chance; only
    documents that consist of it go.
    """
    keyed = _with_keys(docs)
    texts = keyed.select("row_key", "doc.text")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    is_short = words.word_count(words.ascii_lower(F.col("text")), words.PUNCTUATION) < decontamination.WINDOW
    found = decontamination.contaminated(texts, items.where(~is_short), id_column="row_key")
    plain = F.trim(F.regexp_replace(words.ascii_lower(F.col("text")), words.PUNCTUATION, " ")).alias("plain")
    answers = items.where(is_short).select(plain).where("plain != ''").distinct()
    same = texts.where(is_short).select("row_key", plain).join(answers, "plain", "left_semi")
    gone = found.where("n_hit > 0").select(F.col("doc_id").alias("row_key")).unionByName(same.select("row_key"))
    return keyed.join(gone, "row_key", "left_anti").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    clean = docs.withColumn("text", credentials.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix of sources takes, with ``copies``, how often a training run is to read each.

    Where documents have a column of that name, the new one is called ``mix_copies``.
    """
    mix = mixing.mix(docs, mixing.rotating_weights(docs, (3, 1, 2)), share=1.5, most=2.0)
    taken = mix.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("times")).where("times > 0")
    name = "copies"
    while name in docs.columns:
        name = f"mix_{name}"
    kept = docs.select("doc_id", F.struct("*").alias("doc")).join(taken, F.col("doc_id").eqNullSafe(F.col("mixed_id")))
    return kept.select("doc.*", F.col("times").alias(name))


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    The result of each stage is a Parquet table in a new folder below the shared
    checkpoint folder, so a lost executor repeats part of one stage at most.
    """
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
