"""Helpers for reading XML text exactly with ``from_xml``.

``from_xml`` decodes entities and, for an element read as a string, returns
its inner markup when the element has child elements (mixed content). To get
the XPath string value of such an element, escaped ``<`` characters are first
swapped for a private-use placeholder, the remaining tags are stripped, and
the placeholder is turned back into ``<``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for an escaped '<' while element markup is stripped.
LT_PLACEHOLDER = "\ue000"

# Options for every from_xml call: namespace prefixes are dropped (so
# dc:title and purl:title are both "title"), text keeps its surrounding
# white space, and unparseable input lands in _corrupt_record.
XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# Like XML_OPTIONS, without a corrupt-record column.
XML_OPTIONS_PLAIN = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
}


def escape_cdata(xml: Column) -> Column:
    """CDATA sections as escaped text, so that nothing in them is taken for markup."""
    parts = F.split(xml, r"<!\[CDATA\[")

    def section(part: Column) -> Column:
        inner = F.substring_index(part, "]]>", 1)
        escaped = F.replace(F.replace(inner, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))
        rest = F.substring(part, F.length(inner) + 4, F.length(part))
        # A section that never ends is left for the parser to reject.
        return F.when(part.contains("]]>"), F.concat(escaped, rest)).otherwise(F.concat(F.lit("<![CDATA["), part))

    sections = F.transform(F.slice(parts, 2, F.size(parts)), section)
    return F.when(xml.contains("<![CDATA["), F.concat(F.get(parts, 0), F.array_join(sections, ""))).otherwise(xml)


def protect_escaped_lt(xml: Column) -> Column:
    """Replace escaped '<' (named, numeric or in a CDATA section) with the placeholder."""
    may_hold = xml.contains("&lt;") | xml.contains("&#") | xml.contains("<![CDATA[")
    return F.when(may_hold, F.regexp_replace(escape_cdata(xml), r"&(lt|#0*60|#[xX]0*3[cC]);", LT_PLACEHOLDER)).otherwise(xml)


def mark_elements(text: Column, xml: Column, namespace: str, names: tuple[str, ...], mark: str) -> Column:
    """Rename the payload's elements of a namespace from ``prefix:name`` to ``mark`` + ``name``.

    ``text`` is the record to rename them in, ``xml`` the same record as landed, which tells
    how the namespace is bound.

    ``from_xml`` drops prefixes, so elements of other namespaces with the same local name
    would be read alike. A prefix counts when the record binds it to the namespace; where
    the namespace is a default one, unprefixed elements after the header count too.
    """
    bound = rf"\s*=\s*[\"']{re.escape(namespace)}[\"']"
    # All declarations of the namespace; what follows the last one need not be searched for them.
    declared = F.left(xml, F.length(xml) - F.length(F.substring_index(xml, namespace, -1)) + 1)
    prefixes = F.array_distinct(F.regexp_extract_all(declared, F.lit(rf"xmlns:([A-Za-z_][\w.-]*){bound}"), 1))
    prefix = F.concat(F.lit(r"(?:\Q"), F.array_join(prefixes, r"\E|\Q"), F.lit(r"\E):"))
    name = F.lit(rf"({'|'.join(names)})(?=[\s/>])")
    prefixed = F.regexp_replace(text, F.concat(F.lit("<(/?)"), prefix, name), F.lit(f"<$1{mark}$2"))
    header = F.regexp_extract(prefixed, r"^[\s\S]*?</(?:[A-Za-z_][\w.-]*:)?header\s*>", 0)
    payload = F.substring(prefixed, F.length(header) + 1, F.length(prefixed))
    unprefixed = F.concat(header, F.regexp_replace(payload, F.concat(F.lit("<(/?)"), name), F.lit(f"<$1{mark}$2")))
    # Mostly one prefix is declared around all elements that have it. Then they can be renamed
    # whatever their names, which takes no pattern.
    opening, closing = (F.concat(F.lit(tag), F.get(prefixes, 0), F.lit(":")) for tag in ("<", "</"))
    around_all = (F.size(prefixes) == 1) & ~declared.contains(opening)
    renamed = F.replace(F.replace(text, opening, F.lit(f"<{mark}")), closing, F.lit(f"</{mark}"))
    return F.when(declared.rlike(rf"\sxmlns{bound}"), unprefixed).when(around_all, renamed).otherwise(prefixed)


def element_text(inner: Column) -> Column:
    """String value of an element from its inner markup, entities decoded."""
    text = F.when(inner.contains("<"), F.regexp_replace(inner, r"<[^>]*>", "")).otherwise(inner)
    return F.replace(text, F.lit(LT_PLACEHOLDER), F.lit("<"))


# Parts of a document that may hold "<" without opening an element.
_NO_ELEMENTS = r"<!\[CDATA\[[\s\S]*?\]\]>|<!--[\s\S]*?-->|<\?[\s\S]*?\?>"


def wrapped(xml: Column) -> Column:
    """The document inside an element of its own.

    ``from_xml`` stops reading at the root's closing tag. Inside a wrapper that is not the
    end yet, so a stray closing tag or a second record shows.
    """
    return F.concat(F.lit("<w>"), F.regexp_replace(xml, r"^\s*+<\?xml[^>]*\?>", ""), F.lit("</w>"))


def well_formed(xml: Column, corrupt: Column) -> Column:
    """True when the text is a single well-formed XML document.

    ``corrupt`` is what parsing the ``wrapped`` text reported. The first tag must also be
    the root's and the last one close it, so nothing stands beside the root but comments,
    processing instructions and white space.
    """
    other_markup = xml.contains("<!") | xml.contains("<?")
    bare = F.when(other_markup, F.regexp_replace(xml, _NO_ELEMENTS, "")).otherwise(xml)
    closes_root = bare.rlike(r"^\s*+(?:<([A-Za-z_][\w.:-]*+)(?s:.*)</\1\s*+>|<[^<>]*/>)\s*+$")
    return xml.isNotNull() & F.when(corrupt.isNull(), closes_root).otherwise(F.lit(False))


def metadata_root_name(xml: Column) -> Column:
    """Qualified name of the first element inside ``metadata`` ('' if none)."""
    return F.regexp_extract(
        xml,
        r"<(?:[A-Za-z_][\w.-]*:)?metadata(?:\s[^>]*)?>(?:\s++|<!--[\s\S]*?-->)*+<([A-Za-z_][\w.:-]*)",
        1,
    )


def has_element(xml: Column, local_name: str) -> Column:
    """True when an element with this local name occurs in the text."""
    # Most texts without the element don't hold its name at all, which is found out faster.
    return xml.contains(local_name) & xml.rlike(r"<(?:[A-Za-z_][\w.-]*:)?" + local_name + r"(?:[\s/>])")
