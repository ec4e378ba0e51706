"""Bounded samples of labelled documents for training on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_fold(id_column: str, folds: int, fold: int):
    """Whether a document belongs to one of ``folds`` parts, by the CRC-32 of its id as text.

    A null id belongs to no part.
    """
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def _chosen(rows: DataFrame, label: str, per_label: int, id_column: str, salt: str) -> DataFrame:
    """About ``1.25 * per_label`` rows of each label, chosen by a hash of their id."""
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows
    share = F.create_map(*(F.lit(x) for r in counts for x in (r[label], min(1.0, 1.25 * per_label / r["count"]))))
    chance = F.pmod(F.xxhash64(F.col(id_column), F.lit(salt)), F.lit(1 << 24)) / (1 << 24)
    return rows.where(chance < share[F.col(label)])


def with_labels(documents: DataFrame, labels: DataFrame, label: str, per_label: int = 5000, id_column: str = "doc_id") -> DataFrame:
    """Id, text and label of about ``1.25 * per_label`` labelled documents for each label.

    They are chosen before their texts are read, so the join broadcasts a list of
    bounded size and moves no texts.
    """
    chosen = _chosen(labels.where(F.col(label).isNotNull()), label, per_label, id_column, "labels").select(id_column, label)
    return documents.select(id_column, "text").join(F.broadcast(chosen), id_column)


def labelled_sample(rows: DataFrame, label: str, per_label: int, max_chars: int, id_column: str = "doc_id", extra: str | None = None) -> list:
    """About ``per_label`` rows of each label, as a list of (label, text), in a fixed order.

    With ``extra``, that column follows.
    Rows are chosen by a hash of their id, so a rerun draws the same ones. Rows
    without a label or text, and texts over ``max_chars`` characters, are not drawn;
    texts are never cut. At most ``1.5 * per_label * max_chars`` characters a label
    are to be expected.
    """
    known = rows.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    drawn = _chosen(known, label, per_label, id_column, "sample").where(F.length("text") <= max_chars)
    drawn = drawn.select(label, "text", *([extra] if extra else []))
    return sorted(tuple(r) for r in drawn.collect())
