"""The metadata of a harvested record as a table of its elements, from one pass over its XML.

``from_xml`` needs a schema, merges elements of different namespaces and loses the order of
elements with different names. Where that matters, a record is read once into a map from the
path of an element to all elements with that path, and rules look paths up in the map. A path
joins the names from below ``metadata`` with ``/``; a name is ``{namespace}local``, so the
prefixes that a repository uses do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from xml.parsers import expat
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

XML_LANG = "{http://www.w3.org/XML/1998/namespace}lang"

#: ``place`` numbers the elements of a record in document order, ``parent`` is the place of the
#: element around it (0: ``metadata``), ``text`` holds all text inside, that of nested elements included.
NODE = "struct<place: int, parent: int, text: string, attributes: map<string, string>>"
NODES = f"map<string, array<{NODE}>>"
FIELDS = "array<struct<path: string, occurrences: int, filled: int>>"

_BLANK = " \t\r\n"

#: Records whose elements are held at once.
AT_ONCE = 200


def path(*names: str, namespace: str) -> str:
    """The path of nested elements that all belong to one namespace."""
    return "/".join(f"{{{namespace}}}{name}" for name in names)


# Records of one format have the same few names and paths over and over.
@lru_cache(10_000)
def _name(tag: str) -> str:
    """``{namespace}local`` of a name as the parser gives it."""
    namespace, _, local = tag.rpartition(" ")
    return f"{{{namespace}}}{local}"


@lru_cache(10_000)
def _path_below(above: str, tag: str) -> str:
    return f"{above}/{_name(tag)}" if above else _name(tag)


@lru_cache(10_000)
def _local_name(where: str) -> str:
    return where.rpartition("}")[2]


class _Elements:
    """The elements below the ``metadata`` of one record, in the order in which they end."""

    def __init__(self, xml: str):
        #: (path, place, parent's place, text pieces from, to, attributes)
        self.found: list[tuple[str, int, int, int, int, dict[str, str]]] = []
        self.text: list[str] = []
        parser = expat.ParserCreate(namespace_separator=" ")
        parser.buffer_text = True
        parser.StartElementHandler, parser.EndElementHandler = self._handlers()
        parser.CharacterDataHandler = self.text.append
        parser.Parse(xml, True)

    def _handlers(self) -> tuple[Callable[[str, dict[str, str]], None], Callable[[str], None]]:
        """What to do where an element starts and ends; functions with few lookups, as they run for every element."""
        found, text, around = self.found, self.text, []
        depth = places = 0

        def start(tag: str, attributes: dict[str, str]) -> None:
            nonlocal depth, places
            depth += 1
            if around:
                above = around[-1]
                places += 1
                around.append((_path_below(above[0], tag), places, above[1], len(text), attributes))
            elif depth == 2 and tag.rpartition(" ")[2] == "metadata":
                around.append(("", 0, 0, 0, {}))

        def end(_: str) -> None:
            nonlocal depth
            depth -= 1
            if around:
                where, place, parent, start, attributes = around.pop()
                if where:
                    found.append((where, place, parent, start, len(text), attributes))

        return start, end


def _elements(xml: str | None) -> _Elements | None:
    """None for text that is not a well-formed document."""
    try:
        return None if xml is None else _Elements(xml)
    except expat.ExpatError:
        return None


def _once(read: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """The function, not copied into filters on what it returns, as that would read each record again."""
    return read.asNondeterministic()


def nodes(xml: Column, names: Iterable[str]) -> Column:
    """The elements with one of the local ``names``, by path, each list in document order.

    Elements of other names are passed over, so no text is held once for each element around
    it. NULL for text that is not well-formed XML.
    """
    wanted = frozenset(names)

    @F.arrow_udf(NODES)
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _in_pieces(batches, wanted)

    return _once(read)(xml)


def _in_pieces(batches: Iterator[pa.Array], wanted: frozenset[str]) -> Iterator[pa.Array]:
    """The elements of batches of records, a few records at a time, so that memory doesn't grow with a batch."""
    for batch in batches:
        for start in range(0, max(len(batch), 1), AT_ONCE):
            yield _nodes(batch.slice(start, AT_ONCE), wanted)
        # Else it would be held while the next one is received.
        del batch


def _nodes(batch: pa.Array, wanted: frozenset[str]) -> pa.Array:
    ends, paths, sizes, places, parents, texts = [0], [], [0], [], [], []
    attribute_ends, keys, values, missing = [0], [], [], []
    for xml in batch.to_pylist():
        by_path: dict[str, list] = {}
        if (record := _elements(xml)) is not None:
            text = record.text
            for element in record.found:
                if _local_name(element[0]) in wanted:
                    by_path.setdefault(element[0], []).append(element)
            for where, elements in by_path.items():
                paths.append(where)
                # None of them is inside another, as their paths are equal, so they end in document order.
                places += [e[1] for e in elements]
                parents += [e[2] for e in elements]
                texts += ["".join(text[e[3] : e[4]]) for e in elements]
                for *_, attributes in elements:
                    if attributes:
                        keys += map(_name, attributes)
                        values += attributes.values()
                    attribute_ends.append(len(keys))
                sizes.append(len(places))
        ends.append(len(paths))
        missing.append(record is None)
    attributes = pa.MapArray.from_arrays(pa.array(attribute_ends, pa.int32()), pa.array(keys, pa.string()), pa.array(values, pa.string()))
    columns = [pa.array(places, pa.int32()), pa.array(parents, pa.int32()), pa.array(texts, pa.string()), attributes]
    elements = pa.StructArray.from_arrays(columns, names=["place", "parent", "text", "attributes"])
    lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), elements)
    return pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(paths, pa.string()), lists, mask=pa.array(missing, pa.bool_()))


def fields(xml: Column) -> Column:
    """Every path of elements and of attributes (a last step ``@{namespace}name``), how often it occurs and is not blank.

    NULL for text that is not well-formed XML.
    """

    @F.arrow_udf(FIELDS)
    def read(batch: pa.Array) -> pa.Array:
        out = []
        for xml in batch.to_pylist():
            record = _elements(xml)
            if record is None:
                out.append(None)
                continue
            counts: dict[str, list[int]] = {}
            # How many of the first pieces of text are not blank.
            ink = [0]
            for piece in record.text:
                ink.append(ink[-1] + (piece.strip(_BLANK) != ""))
            for where, _, _, start, end, attributes in record.found:
                count = counts.setdefault(where, [0, 0])
                count[0] += 1
                count[1] += ink[end] > ink[start]
                for name, value in attributes.items():
                    count = counts.setdefault(f"{where}/@{_name(name)}", [0, 0])
                    count[0] += 1
                    count[1] += value.strip(_BLANK) != ""
            out.append([{"path": p, "occurrences": n, "filled": filled} for p, (n, filled) in counts.items()])
        return pa.array(out, pa.list_(pa.struct([("path", pa.string()), ("occurrences", pa.int32()), ("filled", pa.int32())])))

    return _once(read)(xml)


class _Copies:
    """The elements of one name directly below the root, as XML that can stand in another document."""

    def __init__(self, xml: str, name: str, default_namespace: str):
        self.found: list[str] = []
        self._source, self._name, self._default = xml.encode(), name, default_namespace
        self._end_tag = re.compile(rb"</(?:[^\s<>:]+:)?" + re.escape(name.encode()) + rb"\s*>")
        self._depth = self._start_at = 0
        self._declared: dict[str | None, str] = {}
        self._around: dict[str | None, str] = {}
        self._own: set[str | None] = set()
        self._root_namespace = ""
        self._inside = False
        self._parser = parser = expat.ParserCreate("utf-8", namespace_separator=" ")
        parser.StartNamespaceDeclHandler = self._declare
        parser.StartElementHandler, parser.EndElementHandler = self._start, self._end
        parser.Parse(self._source, True)

    def _declare(self, prefix: str | None, namespace: str | None) -> None:
        self._declared[prefix] = namespace or ""

    def _start(self, tag: str, _: dict[str, str]) -> None:
        self._depth += 1
        namespace, _, local = tag.rpartition(" ")
        if self._depth == 1:
            self._around, self._root_namespace = self._declared, namespace
        elif self._depth == 2 and local == self._name and namespace == self._root_namespace:
            self._inside, self._start_at, self._own = True, self._parser.CurrentByteIndex, set(self._declared)
        self._declared = {}

    def _end(self, _: str) -> None:
        if self._depth == 2 and self._inside:
            at = self._parser.CurrentByteIndex
            # An element without an end tag ends where the parser stands.
            closing = self._end_tag.match(self._source, at)
            self.found.append(self._standing_alone(self._source[self._start_at : closing.end() if closing else at].decode()))
            self._inside = False
        self._depth -= 1

    def _standing_alone(self, element: str) -> str:
        """The element with the declarations that it takes from the root."""
        needed = {p: uri for p, uri in self._around.items() if p is not None and f"{p}:" in element}
        if self._around.get(None, "") != self._default:
            needed[None] = self._around.get(None, "")
        tag = re.match(r"<[^\s/>]+", element).group()
        added = (f" xmlns{':' + p if p else ''}={quoteattr(uri)}" for p, uri in needed.items() if p not in self._own)
        return f"{tag}{''.join(added)}{element[len(tag):]}"


def copied_elements(xml: Column, name: str, default_namespace: str) -> Column:
    """The elements called ``name`` directly below the root and in its namespace, one after the other, as they stand.

    Namespaces that they take from the root are declared on them, so they keep their meaning in a
    document with the given default namespace. NULL if there are none or the text is not well-formed.
    """

    @F.arrow_udf("string")
    def read(batch: pa.Array) -> pa.Array:
        out = []
        for xml in batch.to_pylist():
            try:
                out.append("".join(_Copies(xml, name, default_namespace).found) or None if xml else None)
            except expat.ExpatError:
                out.append(None)
        return pa.array(out, pa.string())

    return _once(read)(xml)
