"""OAI-PMH repositories as a Spark data source.

A listing is what one chain of ListRecords requests returns: the records of one repository,
set and time slice. Pages of a chain must be asked for one after the other, so a listing is
one partition and time slices are what spreads a harvest over tasks. Filters on
``endpoint_code``, ``run_id`` and ``requested_set`` are applied to the listings before any
request is made.

Requests go through a transport, any picklable callable ``(url, parameters) -> body``;
``RecordedRepository`` answers from records that were landed before.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import lru_cache
from xml.parsers import expat

import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter, In, InputPartition

Transport = Callable[[str, dict[str, str]], str]

SCHEMA = "endpoint_code string, run_id bigint, requested_set string, metadata_prefix string, page_no bigint, fetched_at timestamp, xml string"

#: Columns whose filters choose listings.
FILTERED = ("endpoint_code", "run_id", "requested_set")

OAI_NAMESPACE = "http://www.openarchives.org/OAI/2.0/"


@dataclass(frozen=True)
class Listing(InputPartition):
    endpoint_code: str
    url: str
    metadata_prefix: str
    run_id: int | None = None
    requested_set: str | None = None
    #: Both bounds are inclusive, in whole seconds.
    start: datetime | None = None
    end: datetime | None = None

    def parameters(self) -> dict[str, str]:
        bounds = {"from": self.start, "until": self.end}
        return (
            {"verb": "ListRecords", "metadataPrefix": self.metadata_prefix}
            | ({"set": self.requested_set} if self.requested_set else {})
            | {k: v.strftime("%Y-%m-%dT%H:%M:%SZ") for k, v in bounds.items() if v}
        )


#: Spark needs a partition even where nothing is to be read.
NOTHING = InputPartition(None)

#: Most tasks that listings are dealt to; neighbours share a task where there are more.
MOST_TASKS = 1000


@dataclass(frozen=True)
class Listings(InputPartition):
    """Listings that one task asks for, one after the other."""

    listings: tuple[Listing, ...]


def time_slices(listing: Listing, span: timedelta) -> list[Listing]:
    """The listing cut into slices of at most ``span`` that neither overlap nor leave gaps; whole if it has no bounds."""
    if listing.start is None or listing.end is None:
        return [listing]
    slices, start = [], listing.start.replace(microsecond=0)
    while start <= listing.end:
        end = min(start + span - timedelta(seconds=1), listing.end)
        slices.append(replace(listing, start=start, end=end))
        start = end.replace(microsecond=0) + timedelta(seconds=1)
    return slices


class RepositoryError(Exception):
    """A repository answered with an error other than that no records match."""


def cut_page(body: str) -> tuple[list[str], str | None]:
    """The records of a ListRecords response, as written there, and its resumption token.

    Namespaces that the page declares around a record are declared on the record.
    """
    data = body.encode()
    parser = expat.ParserCreate()
    declared: list[dict[str, str]] = []
    records, text, error = [], {"resumptionToken": "", "error": ""}, []
    at: list = []

    def start(tag: str, attributes: dict[str, str]) -> None:
        name = tag.rpartition(":")[2]
        around = declared[-1] if declared else {}
        declared.append(around | {k: v for k, v in attributes.items() if k == "xmlns" or k.startswith("xmlns:")})
        if name == "record" and len(declared) == 3:
            missing = "".join(f' {k}="{v}"' for k, v in around.items() if k not in attributes)
            at.extend((parser.CurrentByteIndex, len(tag.encode()) + 1, missing.encode()))
        elif name == "error" and len(declared) == 2:
            error.append(attributes.get("code"))
        names.append(name)

    def end(tag: str) -> None:
        declared.pop()
        names.pop()
        if at and len(declared) == 2:
            begin, tag_end, missing = at
            here = parser.CurrentByteIndex
            # An element without content has no closing tag; the parser is past it already.
            record = data[begin : data.index(b">", here) + 1 if data.startswith(b"</", here) else here]
            records.append((record[:tag_end] + missing + record[tag_end:]).decode())
            at.clear()

    def characters(value: str) -> None:
        if names and names[-1] in text and not at:
            text[names[-1]] += value

    names: list[str] = []
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, characters
    parser.Parse(data, True)
    if error and error[0] != "noRecordsMatch":
        raise RepositoryError(f"{error[0]}: {text['error'].strip()}")
    return records, text["resumptionToken"].strip() or None


def _listed(listing: Listing, transport: Transport, retries: int, wait: float) -> Iterator[tuple]:
    parameters, page = listing.parameters(), 0
    while parameters:
        for attempt in range(retries + 1):
            try:
                body = transport(listing.url, parameters)
                break
            except OSError:
                if attempt == retries:
                    raise
                time.sleep(wait * 2**attempt)
        records, token = cut_page(body)
        now = datetime.now(UTC)
        for xml in records:
            yield listing.endpoint_code, listing.run_id, listing.requested_set, listing.metadata_prefix, page, now, xml
        parameters, page = {"verb": "ListRecords", "resumptionToken": token} if token else None, page + 1


class _Reader(DataSourceReader):
    def __init__(self, listings: list[Listing], read: Callable[[Listing], Iterator[tuple]]):
        self.listings, self._read = listings, read

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, EqualTo | In) and len(f.attribute) == 1 else None
            if column in FILTERED:
                wanted = f.value if isinstance(f, In) else (f.value,)
                self.listings = [x for x in self.listings if getattr(x, column) in wanted]
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        size = -(-len(self.listings) // MOST_TASKS)
        return [Listings(tuple(self.listings[i : i + size])) for i in range(0, len(self.listings), size or 1)] or [NOTHING]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for listing in partition.listings if isinstance(partition, Listings) else ():
            yield from self._read(listing)

    def __reduce__(self):
        # Every task gets a copy of the reader; it needs its own listings only, which its partition has.
        return _Reader, ([], self._read)


class _StreamReader(DataSourceStreamReader):
    """Batches of everything changed between two instants; the offset is the last second listed."""

    def __init__(self, listings: list[Listing], read: Callable[[Listing], Iterator[tuple]], span: timedelta, since: datetime, clock: Callable[[], datetime]):
        self._listings, self._read, self._span, self._since, self._clock = listings, read, span, since, clock

    def initialOffset(self) -> dict:
        return {"listed_until": int(self._since.timestamp()) - 1}

    def latestOffset(self) -> dict:
        return {"listed_until": int(self._clock().timestamp())}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        first, last = (datetime.fromtimestamp(second, UTC) for second in (start["listed_until"] + 1, end["listed_until"]))
        return [part for x in self._listings for part in time_slices(replace(x, start=first, end=last), self._span)] or [NOTHING]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return self._read(partition) if isinstance(partition, Listing) else iter(())


def _source(label: str, make_reader: Callable, make_stream_reader: Callable) -> type[DataSource]:
    class OaiPmh(DataSource):
        @classmethod
        def name(cls) -> str:
            return label

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return make_reader()

        def streamReader(self, schema) -> DataSourceStreamReader:
            return make_stream_reader()

    return OaiPmh


def read_listings(
    spark: SparkSession, listings: Iterable[Listing], transport: Transport, span: timedelta = timedelta(days=30), retries: int = 3, wait: float = 1.0
) -> DataFrame:
    """All records of the listings, one row for each record of each listing.

    Listings with both bounds are cut into slices of ``span``. A request that fails with an
    ``OSError`` is repeated up to ``retries`` times, after ``wait`` seconds and then twice as
    long each time; then its task fails, which Spark repeats.
    """
    parts = [part for x in listings for part in time_slices(x, span)]
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(_source("oai_pmh", lambda: _Reader(parts, lambda x: _listed(x, transport, retries, wait)), lambda: None))
    return spark.read.format("oai_pmh").load()


def stream_listings(
    spark: SparkSession,
    listings: Iterable[Listing],
    transport: Transport,
    since: datetime,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC) - timedelta(minutes=1),
    span: timedelta = timedelta(days=30),
    retries: int = 3,
    wait: float = 1.0,
) -> DataFrame:
    """The records of the listings as a stream, from ``since`` on.

    Each micro-batch lists what changed after the last one, up to what ``clock`` says. The
    stream's checkpoint holds the second reached; a stream that was stopped lists from the
    next second on, and a batch that was cut short is listed again with the same bounds.
    """
    templates = list(listings)
    reader = lambda: _StreamReader(templates, lambda x: _listed(x, transport, retries, wait), span, since, clock)  # the class is pickled with it
    spark.dataSource.register(_source("oai_pmh_stream", lambda: None, reader))
    return spark.readStream.format("oai_pmh_stream").load()


@lru_cache(maxsize=4)
def _recorded(url: str, requested_set: str | None, first: int | None, last: int | None) -> list[str]:
    """The records of a set changed between two instants, in the order in which they are listed."""
    system, path = fs.FileSystem.from_uri(url)
    field = ds.field("requested_set")
    wanted = field.is_null() if requested_set is None else field == requested_set
    wanted = wanted if first is None else wanted & (ds.field("changed") >= first)
    wanted = wanted if last is None else wanted & (ds.field("changed") <= last)
    columns = ["changed", "landing_id", "xml"]
    table = pq.read_table(path, columns=columns, filesystem=system, partitioning=None, filters=wanted)
    return table.sort_by([("changed", "ascending"), ("landing_id", "ascending")]).column("xml").to_pylist()


@dataclass(frozen=True)
class RecordedRepository:
    """A transport that answers from recorded records, without a network.

    The URL of a repository is a folder of Parquet files that every executor reaches, with
    ``requested_set``, ``changed`` (seconds since 1970), ``landing_id`` and ``xml``.
    """

    page_size: int = 100

    def __call__(self, url: str, parameters: dict[str, str]) -> str:
        asked = json.loads(parameters["resumptionToken"]) if "resumptionToken" in parameters else {**parameters, "at": 0}
        first, last = (int(datetime.fromisoformat(asked[b]).timestamp()) if b in asked else None for b in ("from", "until"))
        found = _recorded(url, asked.get("set"), first, last)
        if not found:
            return f'<OAI-PMH xmlns="{OAI_NAMESPACE}"><error code="noRecordsMatch"/></OAI-PMH>'
        end = asked["at"] + self.page_size
        token = json.dumps(asked | {"at": end}).replace("&", "&amp;").replace("<", "&lt;") if end < len(found) else ""
        page = "".join(found[asked["at"] : end])
        return f'<OAI-PMH xmlns="{OAI_NAMESPACE}"><ListRecords>{page}<resumptionToken>{token}</resumptionToken></ListRecords></OAI-PMH>'
