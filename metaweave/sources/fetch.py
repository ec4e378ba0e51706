"""Fetching side lookups through an injected transport.

``fetch_lookups`` turns a table of lookup requests into recorded responses
with the columns of ``lookup_responses``, so the keyed-table and join
operators work the same on fresh and on landed answers. The network call is
the one piece of per-row Python in the library: requests are de-duplicated
first, spread over a bounded number of tasks per host (the politeness
budget), answered in Arrow batches by ``mapInPandas``, and the result is
written to the shared checkpoint folder before it is used, so a retried
task never repeats a request batch that already succeeded.

A transport is any picklable callable ``(kind, endpoint, key, extra) ->
(http_status, final_url, body)``; it raises for a network error. Tests pass
a replay transport that answers from recorded pages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaweave.session import cut_lineage

Transport = Callable[[str, str, "str | None", "str | None"], "tuple[int | None, str | None, str | None]"]

REQUEST_COLUMNS = ("kind", "lookup_endpoint", "lookup_key", "key_extra")
RESPONSE_SCHEMA = (
    "kind string, lookup_endpoint string, lookup_key string, key_extra string, "
    "http_status bigint, final_url string, body string, fetched_at timestamp"
)


def _answer(transport: Transport):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, urls, bodies, stamps = [], [], [], []
            for kind, endpoint, key, extra in batch[list(REQUEST_COLUMNS)].itertuples(index=False):
                try:
                    status, url, body = transport(kind, endpoint, key, None if pd.isna(extra) else extra)
                except Exception:
                    status, url, body = None, None, None
                statuses.append(status)
                urls.append(url)
                bodies.append(body)
                stamps.append(pd.Timestamp.now(tz="UTC"))
            out = batch[list(REQUEST_COLUMNS)].copy()
            out["http_status"] = pd.array(statuses, dtype="Int64")
            out["final_url"] = urls
            out["body"] = bodies
            out["fetched_at"] = stamps
            yield out

    return run


def fetch_lookups(requests: DataFrame, transport: Transport, tasks_per_host: int = 4) -> DataFrame:
    """Answer each distinct request once; returns rows shaped like ``lookup_responses``.

    Requests are partitioned by host and a salt in ``[0, tasks_per_host)``,
    so no host receives more than ``tasks_per_host`` concurrent tasks while
    different hosts proceed in parallel.
    """
    distinct = requests.select(*REQUEST_COLUMNS).dropDuplicates(list(REQUEST_COLUMNS))
    host = F.coalesce(F.try_parse_url(F.col("lookup_endpoint"), F.lit("HOST")), F.col("lookup_endpoint"))
    salt = F.pmod(F.xxhash64("lookup_key", "key_extra"), F.lit(tasks_per_host))
    spread = distinct.withColumn("_host", host).withColumn("_salt", salt).repartition("_host", "_salt").drop("_host", "_salt")
    answered = spread.mapInPandas(_answer(transport), RESPONSE_SCHEMA)
    return cut_lineage(answered.withColumn("lookup_id", F.xxhash64(*REQUEST_COLUMNS)))


class RecordedTransport:
    """A transport that answers from recorded responses and never opens a socket.

    ``answers`` maps (kind, endpoint, key, extra) to (http_status,
    final_url, body); a request it has no answer for raises
    ``ConnectionError``, which is recorded as a network error.
    """

    def __init__(self, answers: dict):
        self.answers = dict(answers)

    def __call__(self, kind, endpoint, key, extra):
        try:
            return self.answers[(kind, endpoint, key, extra)]
        except KeyError:
            raise ConnectionError(f"no recorded answer for {kind} {key}") from None
