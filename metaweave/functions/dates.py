"""Date rules: labelled DC dates, date slicing and UTC instants.

Dates are sliced from their text and never pass through a timestamp, so a
value keeps the calendar date of its own offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metaweave.functions.text import trim_space

DATE_LABELS = ("Created", "Submitted", "Updated")


def labelled_date(text: Column) -> Column:
    """struct(date_type, value) of a DC date text.

    Text starting with a label has that type and keeps what follows its
    first space; other text is ``Issued`` and keeps its first 10 characters.
    """
    label = None
    for name in DATE_LABELS:
        cond = text.startswith(name)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    after_space = F.when(F.instr(text, " ") > 0, F.substring(text, F.instr(text, " ") + 1, 1 << 30)).otherwise(
        F.lit("")
    )
    value = F.when(label.isNotNull(), after_space).otherwise(F.substring(text, 1, 10))
    return F.struct(F.coalesce(label, F.lit("Issued")).alias("date_type"), value.alias("value"))


def publication_year(first_date_text: Column) -> Column:
    """First 4 characters of the first date after label removal, else '0000'."""
    return F.when(
        first_date_text.isNull(), F.lit("0000")
    ).otherwise(F.substring(labelled_date(first_date_text)["value"], 1, 4))


def before_t(text: Column) -> Column:
    """Text before the first ``T``; empty when there is none."""
    return F.when(F.instr(text, "T") > 0, F.substring_index(text, "T", 1)).otherwise(F.lit(""))


def date_prefix(text: Column) -> Column:
    """First 10 characters: the calendar date in the value's own offset."""
    return F.substring(text, 1, 10)


def truncate_date(text: Column, rule: str) -> Column:
    """Date part by rule ``before_t`` or ``prefix``."""
    if rule == "before_t":
        return before_t(text)
    if rule == "prefix":
        return date_prefix(text)
    raise ValueError(f"unknown date rule: {rule}")


def utc_instant(text: Column) -> Column:
    """Timestamp of an ISO text; a bare ``yyyy-MM-dd`` is midnight UTC. NULL if unparseable."""
    t = trim_space(text)
    full = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(t, F.lit("T00:00:00Z"))).otherwise(t)
    return full.try_cast("timestamp")


def utc_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd'T'HH:mm:ss'Z'`` in UTC, cut to seconds.

    ``date_format`` renders in the session time zone, so the instant is
    first shifted by that zone's offset; the result is UTC whatever the
    session's zone.
    """
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
