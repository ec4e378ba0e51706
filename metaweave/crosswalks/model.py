"""The typed DataCite resource shared by all crosswalks.

A NULL array means the property's wrapper is absent; an empty array means
the wrapper is written with nothing in it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAME_ID = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("scheme", T.StringType()), T.StructField("scheme_uri", T.StringType())]
)
AGENT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("name_type", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("given_name", T.StringType()),
        T.StructField("family_name", T.StringType()),
        T.StructField("affiliation", T.StringType()),
        T.StructField("name_id", NAME_ID),
    ]
)


def _struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


IDENTIFIER = _struct("value", "type")
TITLE = _struct("value", "lang", "type")
SUBJECT = _struct("value", "lang", "scheme", "scheme_uri")
DATE = _struct("value", "type", "info")
ALT_ID = _struct("value", "type")
REL_ID = _struct("value", "type", "relation")
RIGHTS = _struct("value", "lang", "uri", "identifier")
DESCRIPTION = _struct("value", "lang", "type")
GEO = _struct("place", "lang")
FUNDING = T.StructType(
    [
        T.StructField("funder_name", T.StringType()),
        T.StructField("funder_id", T.StringType()),
        T.StructField("award_numbers", T.ArrayType(T.StringType())),
    ]
)

RESOURCE = T.StructType(
    [
        T.StructField("identifier", IDENTIFIER),
        T.StructField("creators", T.ArrayType(AGENT)),
        T.StructField("titles", T.ArrayType(TITLE)),
        T.StructField("publisher", T.StringType()),
        T.StructField("publication_year", T.StringType()),
        T.StructField("resource_type", _struct("value", "general")),
        T.StructField("subjects", T.ArrayType(SUBJECT)),
        T.StructField("contributors", T.ArrayType(AGENT)),
        T.StructField("dates", T.ArrayType(DATE)),
        T.StructField("language", T.StringType()),
        T.StructField("alternate_identifiers", T.ArrayType(ALT_ID)),
        T.StructField("related_identifiers", T.ArrayType(REL_ID)),
        T.StructField("sizes", T.ArrayType(T.StringType())),
        T.StructField("formats", T.ArrayType(T.StringType())),
        T.StructField("versions", T.ArrayType(T.StringType())),
        T.StructField("rights", T.ArrayType(RIGHTS)),
        T.StructField("descriptions", T.ArrayType(DESCRIPTION)),
        T.StructField("geo_locations", T.ArrayType(GEO)),
        T.StructField("funding", T.ArrayType(FUNDING)),
    ]
)

HEADER = T.StructType(
    [
        T.StructField("identifier", T.StringType()),
        T.StructField("datestamp", T.StringType()),
        T.StructField("set_specs", T.ArrayType(T.StringType())),
        T.StructField("status", T.StringType()),
    ]
)


def _s(c) -> Column:
    if c is None:
        return F.lit(None).cast("string")
    if isinstance(c, str):
        return F.lit(c)
    return c.cast("string")


def agent(
    name,
    name_type=None,
    role=None,
    given_name=None,
    family_name=None,
    affiliation=None,
    id_value=None,
    id_scheme=None,
    id_scheme_uri=None,
) -> Column:
    """An agent struct (creator or contributor)."""
    name_id = F.when(
        _s(id_value).isNotNull(),
        F.struct(_s(id_value).alias("value"), _s(id_scheme).alias("scheme"), _s(id_scheme_uri).alias("scheme_uri")),
    ).cast(NAME_ID)
    return F.struct(
        _s(name).alias("name"),
        _s(name_type).alias("name_type"),
        _s(role).alias("role"),
        _s(given_name).alias("given_name"),
        _s(family_name).alias("family_name"),
        _s(affiliation).alias("affiliation"),
        name_id.alias("name_id"),
    )


def strings(*pairs) -> Column:
    """A struct of string fields from (name, value) pairs; plain strings become literals."""
    return F.struct(*[_s(v).alias(n) for n, v in pairs])


def resource(**props: Column) -> Column:
    """The resource struct; properties not given are NULL (absent)."""
    unknown = set(props) - set(RESOURCE.fieldNames())
    if unknown:
        raise ValueError(f"unknown resource properties: {sorted(unknown)}")
    fields = []
    for f in RESOURCE.fields:
        value = props.get(f.name)
        fields.append((value if value is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return F.struct(*fields)


def header(identifier, datestamp, set_specs=None, status=None) -> Column:
    """The OAI header struct written with a resource."""
    return F.struct(
        _s(identifier).alias("identifier"),
        _s(datestamp).alias("datestamp"),
        (set_specs if set_specs is not None else F.lit(None)).cast("array<string>").alias("set_specs"),
        _s(status).alias("status"),
    )


def nonempty(arr: Column) -> Column:
    """The array, or NULL when it is NULL or empty."""
    return F.when(F.size(arr) > 0, arr)
