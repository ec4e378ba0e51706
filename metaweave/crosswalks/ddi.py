"""DDI Codebook 2.5 records to DataCite (19 properties).

The elements of a record come from one pass over its XML (``functions.xmlnodes``), by path and
in document order. Sections may repeat; their elements are put together. Only elements of the
DDI namespace count, whatever their prefix, and the header serves as a fallback only when the
envelope declares the OAI namespace. Where the order of elements with different names matters,
they are sorted by their place in the record: funders and grant numbers inside ``prodStmt``,
``bibCit`` and ``othId`` references, and the three size elements.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaweave.crosswalks import model
from metaweave.functions.dates import before_t
from metaweave.functions.text import normalize_space
from metaweave.functions.xmlnodes import XML_LANG, nodes, path
from metaweave.functions.xmltext import metadata_root_name

DDI_PREFIX = "oai_ddi25"
DDI_NAMESPACE = "ddi:codebook:2_5"
OAI_NAMESPACE = "http://www.openarchives.org/OAI/2.0/"

_DATED = ("date", "event")
_TERM = ("vocab", "vocabURI", "lang")

# What is read below ``codeBook``: a section holds further sections and elements, an
# element names the attributes that are read with its text.
CODEBOOK = {
    "docDscr": {"citation": {"abstract": ("lang",)}},
    "stdyDscr": {
        "citation": {
            "titlStmt": {"titl": ("lang",), "parTitl": ("lang",), "altTitl": ("lang",), "IDNo": ("agency",)},
            "rspStmt": {"AuthEnty": ("affiliation",), "othId": ("affiliation",)},
            "prodStmt": {"producer": ("affiliation",), "prodDate": _DATED, "fundAg": ("abbr",), "grantNo": ()},
            "distStmt": {
                "distrbtr": ("affiliation",),
                "contact": ("affiliation", "email"),
                "depositr": ("affiliation",),
                "distDate": _DATED,
            },
            "holdings": ("URI",),
            "verStmt": {"version": ("version", "date")},
        },
        "stdyInfo": {
            "subject": {"keyword": _TERM, "topcClas": _TERM},
            "abstract": ("lang",),
            "sumDscr": {
                "dataCollector": ("affiliation",),
                "collDate": _DATED,
                "timePrd": _DATED,
                "nation": ("lang",),
                "notes": ("lang",),
                "dataKind": (),
            },
        },
        "dataAccs": {"useStmt": {"restrctn": ("lang",)}},
    },
    "fileDscr": {"fileTxt": {"fileName": (), "fileFormat": ("format",)}},
}


def _arr(c: Column) -> Column:
    return F.coalesce(c, F.array())


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _exists(c: Column) -> Column:
    return F.coalesce(F.size(c) > 0, F.lit(False))


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


#: Elements that refer to other works, at any depth of a study.
REFERENCES = ("bibCit", "othId")
#: Elements that tell the size of a file.
SIZES = ("fileSize", "size", "bytes")


def _element_names(section: dict) -> set[str]:
    """Names of the elements that are read, and of sections whose mere presence counts."""
    below = [_element_names(inner) if isinstance(inner, dict) else {name} for name, inner in section.items()]
    return set().union(*below)


NAMES = frozenset(_element_names(CODEBOOK) | {*REFERENCES, *SIZES, "sumDscr"})


def _at(nodes: Column, *names: str) -> Column:
    """The elements below ``codeBook`` with this path."""
    return _arr(F.try_element_at(nodes, F.lit(path("codeBook", *names, namespace=DDI_NAMESPACE))))


def _section(section: dict, above: tuple[str, ...] = ()) -> str:
    """SQL of a struct laid out as a section of ``CODEBOOK``, read from the map ``_nodes``.

    An element becomes struct(_VALUE, _attribute...), or just its text if it has no attributes.
    """
    fields = []
    for name, inner in section.items():
        if isinstance(inner, dict):
            field = _section(inner, (*above, name))
        else:
            names = {a: XML_LANG if a == "lang" else f"{{}}{a}" for a in inner}
            kept = "".join(f", try_element_at(n.attributes, '{full}') AS _{a}" for a, full in names.items())
            where = path("codeBook", *above, name, namespace=DDI_NAMESPACE)
            value = f"struct(n.text AS _VALUE{kept})" if inner else "n.text"
            field = f"transform(coalesce(try_element_at(_nodes, '{where}'), array()), n -> {value})"
        fields.append(f"{field} AS {name}")
    return f"struct({', '.join(fields)})"


def _below(nodes: Column, section: tuple[str, ...], names: tuple[str, ...]) -> Column:
    """Normalised texts of the elements with one of the names at any depth of a section, in document order."""
    *above, last = section
    inside = f"{path('codeBook', *above, namespace=DDI_NAMESPACE)}/"
    step = f"/{path(last, namespace=DDI_NAMESPACE)}/"

    def wanted(where: Column, _: Column) -> Column:
        is_named = F.substring_index(where, "/{", -1).isin(*(f"{DDI_NAMESPACE}}}{name}" for name in names))
        return where.startswith(inside) & F.concat(F.lit("/"), where).contains(step) & is_named

    found = F.flatten(F.map_values(F.map_filter(nodes, wanted)))
    placed = F.array_sort(F.transform(found, lambda n: F.struct(n["place"].alias("place"), n["text"].alias("text"))))
    return F.transform(placed, lambda n: normalize_space(n["text"]))


def _declares(xml: Column, namespace: str) -> Column:
    return xml.contains(f'"{namespace}"') | xml.contains(f"'{namespace}'")


def with_codebook(df: DataFrame, when: Column | None = None, names: Iterable[str] = NAMES) -> DataFrame:
    """Add the ``codeBook`` of ``xml`` as ``_cb``, laid out as in ``CODEBOOK``, where ``when`` holds.

    Further fields are ``references`` and ``sizes`` (texts in document order), ``funders`` and
    ``grants`` (with their places), and ``has_summary``. A payload outside the DDI namespace has
    no elements here, so every property takes its fallback. A caller that needs few elements
    gives their ``names``.
    """
    xml = F.col("xml")
    df = df.withColumn("_nodes", nodes(xml if when is None else F.when(when, xml), names))
    found = F.col("_nodes")
    statement = ("stdyDscr", "citation", "prodStmt")
    codebook = F.struct(
        *(F.expr(_section(inner, (name,))).alias(name) for name, inner in CODEBOOK.items()),
        _below(found, ("stdyDscr",), REFERENCES).alias("references"),
        _below(found, ("fileDscr", "fileTxt"), SIZES).alias("sizes"),
        _at(found, *statement, "fundAg").alias("funders"),
        _at(found, *statement, "grantNo").alias("grants"),
        (F.size(_at(found, "stdyDscr", "stdyInfo", "sumDscr")) > 0).alias("has_summary"),
    )
    return df.withColumn("_cb", F.when(found.isNotNull(), codebook)).drop("_nodes")


def has_codebook(xml: Column) -> Column:
    """True when the payload is a ``codeBook`` and the record declares the DDI namespace."""
    return metadata_root_name(xml).rlike("^(.*:)?codeBook$") & _declares(xml, DDI_NAMESPACE)


def in_oai_envelope(xml: Column) -> Column:
    """True when the record envelope declares the OAI namespace, so its header can be read."""
    return _declares(xml, OAI_NAMESPACE)


def identifier(cb: Column, header_id: Column) -> Column:
    cit = cb["stdyDscr"]["citation"]
    idnos = _arr(cit["titlStmt"]["IDNo"])
    doi_ids = F.filter(idnos, lambda i: i["_agency"] == "DOI")
    uris = F.filter(F.transform(_arr(cit["holdings"]), lambda h: h["_URI"]), lambda u: u.isNotNull())
    first_uri = _first(uris)
    agency = _first(F.filter(F.transform(idnos, lambda i: i["_agency"]), lambda a: a.isNotNull()))
    value = (
        F.when(F.size(doi_ids) > 0, _text(_first(doi_ids)["_VALUE"]))
        .when(F.exists(uris, lambda u: u.contains("doi.org")), F.substring_index(first_uri, "doi.org/", -1))
        .when(F.size(idnos) > 0, _text(_first(idnos)["_VALUE"]))
        .otherwise(header_id)
    )
    kind = (
        F.when(F.size(doi_ids) > 0, F.lit("DOI"))
        .when(F.exists(uris, lambda u: u.contains("doi.org")), F.lit("DOI"))
        .when(F.size(idnos) > 0, F.coalesce(agency, F.lit("Other")))
        .otherwise(F.lit("Other"))
    )
    # substring-after gives '' when the first URI lacks the marker.
    value = F.when(
        (F.size(doi_ids) == 0) & F.exists(uris, lambda u: u.contains("doi.org")) & ~first_uri.contains("doi.org/"), F.lit("")
    ).otherwise(value)
    return F.struct(value.alias("value"), kind.alias("type"))


def creators(cb: Column) -> Column:
    cit = cb["stdyDscr"]["citation"]
    auth = _arr(cit["rspStmt"]["AuthEnty"])
    prod = _arr(cit["prodStmt"]["producer"])
    dist = _arr(cit["distStmt"]["distrbtr"])
    return (
        F.when(F.size(auth) > 0, F.transform(auth, lambda a: model.agent(_text(a["_VALUE"]), "Personal", affiliation=a["_affiliation"])))
        .when(F.size(prod) > 0, F.transform(prod, lambda a: model.agent(_text(a["_VALUE"]), "Organizational", affiliation=a["_affiliation"])))
        .when(F.size(dist) > 0, F.array(model.agent(_text(_first(dist)["_VALUE"]), "Organizational")))
        .otherwise(F.array(model.agent(F.lit("Unknown"))))
    )


def titles(cb: Column) -> Column:
    ts = cb["stdyDscr"]["citation"]["titlStmt"]

    def typed(arr: Column, kind: str | None) -> Column:
        return F.transform(_arr(arr), lambda t: model.strings(("value", _text(t["_VALUE"])), ("lang", t["_lang"]), ("type", kind)))

    return F.concat(typed(ts["titl"], None), typed(ts["parTitl"], "TranslatedTitle"), typed(ts["altTitl"], "AlternativeTitle"))


def publisher(cb: Column) -> Column:
    cit = cb["stdyDscr"]["citation"]
    dist = _arr(cit["distStmt"]["distrbtr"])
    prod = _arr(cit["prodStmt"]["producer"])
    return (
        F.when(F.size(dist) > 0, _text(_first(dist)["_VALUE"]))
        .when(F.size(prod) > 0, _text(_first(prod)["_VALUE"]))
        .otherwise(F.lit("Unknown Publisher"))
    )


def _first_attr(arr: Column, attr: str) -> Column:
    return _first(F.filter(F.transform(_arr(arr), lambda x: x[attr]), lambda a: a.isNotNull()))


def publication_year(cb: Column, datestamp: Column) -> Column:
    """Distribution, production or collection date, else the header datestamp; NULL if none."""
    cit = cb["stdyDscr"]["citation"]
    dist = _arr(cit["distStmt"]["distDate"])
    prod = _arr(cit["prodStmt"]["prodDate"])
    coll = _arr(cb["stdyDscr"]["stdyInfo"]["sumDscr"]["collDate"])
    return (
        F.when(_first_attr(dist, "_date").isNotNull(), F.substring(_first_attr(dist, "_date"), 1, 4))
        .when(F.size(dist) > 0, _text(_first(dist)["_VALUE"]))
        .when(_first_attr(prod, "_date").isNotNull(), F.substring(_first_attr(prod, "_date"), 1, 4))
        .when(F.size(prod) > 0, _text(_first(prod)["_VALUE"]))
        .when(_first_attr(coll, "_date").isNotNull(), F.substring(_first_attr(coll, "_date"), 1, 4))
        .when(datestamp.isNotNull(), F.substring(datestamp, 1, 4))
    )


def resource_type(cb: Column) -> Column:
    kinds = _arr(cb["stdyDscr"]["stdyInfo"]["sumDscr"]["dataKind"])
    text = F.when(F.size(kinds) > 0, _text(_first(kinds))).otherwise(F.lit("Survey Data"))
    return F.struct(text.alias("value"), F.lit("Dataset").alias("general"))


def subjects(cb: Column) -> Column:
    subj = cb["stdyDscr"]["stdyInfo"]["subject"]
    terms = F.concat(_arr(subj["keyword"]), _arr(subj["topcClas"]))
    out = F.transform(
        terms,
        lambda s: model.strings(("value", _text(s["_VALUE"])), ("lang", s["_lang"]), ("scheme", s["_vocab"]), ("scheme_uri", s["_vocabURI"])),
    )
    return model.nonempty(out)


def contributors(cb: Column) -> Column:
    cit = cb["stdyDscr"]["citation"]
    collectors = _arr(cb["stdyDscr"]["stdyInfo"]["sumDscr"]["dataCollector"])
    has_authors = _exists(cit["rspStmt"]["AuthEnty"])
    prod = _arr(cit["prodStmt"]["producer"])
    parts = [
        F.transform(
            collectors,
            lambda a: model.agent(
                _text(a["_VALUE"]),
                F.when(_text(a["_VALUE"]).contains(","), F.lit("Personal")),
                role="DataCollector",
                affiliation=a["_affiliation"],
            ),
        ),
        F.when(
            ~has_authors,
            F.transform(prod, lambda a: model.agent(_text(a["_VALUE"]), "Organizational", role="Producer", affiliation=a["_affiliation"])),
        ).otherwise(F.array().cast(model.RESOURCE["contributors"].dataType)),
        F.transform(_arr(cit["rspStmt"]["othId"]), lambda a: model.agent(_text(a["_VALUE"]), role="Other", affiliation=a["_affiliation"])),
        F.transform(
            _arr(cit["prodStmt"]["fundAg"]),
            lambda a: model.agent(_text(a["_VALUE"]), "Organizational", role="Funder", affiliation=a["_abbr"]),
        ),
        F.transform(
            _arr(cit["distStmt"]["contact"]),
            lambda a: model.agent(
                _text(a["_VALUE"]), role="ContactPerson", affiliation=a["_affiliation"], id_value=a["_email"], id_scheme="Email"
            ),
        ),
        F.transform(_arr(cit["distStmt"]["depositr"]), lambda a: model.agent(_text(a["_VALUE"]), role="DataManager", affiliation=a["_affiliation"])),
    ]
    typed = [p.cast(model.RESOURCE["contributors"].dataType) for p in parts]
    opens = (
        _exists(cit["rspStmt"]["othId"])
        | _exists(cit["prodStmt"]["fundAg"])
        | _exists(cit["prodStmt"]["grantNo"])
        | _exists(cit["distStmt"]["contact"])
        | _exists(cit["distStmt"]["depositr"])
        | (F.size(collectors) > 0)
        | (F.size(prod) > 0)
    )
    return F.when(opens, F.concat(*typed))


def _dated(arr: Column, kind: str) -> Column:
    return F.transform(
        _arr(arr),
        lambda d: model.strings(
            ("value", F.when(d["_date"].isNotNull(), before_t(d["_date"])).otherwise(before_t(_text(d["_VALUE"])))),
            ("type", kind),
            ("info", None),
        ),
    )


def dates(cb: Column) -> Column:
    """Production, distribution, collection and version dates, then time periods covered."""
    cit = cb["stdyDscr"]["citation"]
    info = cb["stdyDscr"]["stdyInfo"]
    coll = _arr(info["sumDscr"]["collDate"])
    periods = _arr(info["sumDscr"]["timePrd"])
    versions = F.filter(_arr(cit["verStmt"]["version"]), lambda v: v["_date"].isNotNull())

    def collected(d: Column, i: Column) -> Column:
        later_end = F.filter(F.slice(coll, i + 2, F.greatest(F.size(coll) - i - 1, F.lit(1))), lambda e: e["_event"] == "end")
        later_end = F.when(F.size(coll) > i + 1, later_end).otherwise(F.slice(later_end, 1, 0))
        value = (
            F.when(d["_date"].isNotNull(), before_t(d["_date"]))
            .when((d["_event"] == "start") & (F.size(later_end) > 0), F.concat(F.lit("/"), before_t(_text(_first(later_end)["_date"]))))
            .otherwise(before_t(_text(d["_VALUE"])))
        )
        return model.strings(("value", value), ("type", "Collected"), ("info", None))

    starts = F.filter(periods, lambda p: p["_event"] == "start")
    ends = F.filter(periods, lambda p: p["_event"] == "end")
    covered = "Time Period Covered"
    rng = F.when(
        (F.size(starts) > 0) & (F.size(ends) > 0),
        F.array(
            model.strings(
                ("value", F.concat(before_t(_text(_first(starts)["_date"])), F.lit("/"), before_t(_text(_first(ends)["_date"])))),
                ("type", "Other"),
                ("info", covered),
            )
        ),
    ).otherwise(F.array().cast(model.RESOURCE["dates"].dataType))
    single = F.transform(
        F.filter(periods, lambda p: p["_event"].isNull()),
        lambda d: model.strings(
            ("value", F.when(d["_date"].isNotNull(), before_t(d["_date"])).otherwise(before_t(_text(d["_VALUE"])))),
            ("type", "Other"),
            ("info", covered),
        ),
    )
    parts = [
        _dated(cit["prodStmt"]["prodDate"], "Created"),
        _dated(cit["distStmt"]["distDate"], "Issued"),
        F.transform(coll, collected),
        F.transform(versions, lambda v: model.strings(("value", before_t(v["_date"])), ("type", "Updated"), ("info", None))),
        rng,
        single,
    ]
    opens = (
        _exists(cit["prodStmt"]["prodDate"]) | (F.size(coll) > 0) | (F.size(versions) > 0) | (F.size(periods) > 0)
        | _exists(cit["distStmt"]["distDate"])
    )
    return F.when(opens, F.concat(*[p.cast(model.RESOURCE["dates"].dataType) for p in parts]))


def alternate_identifiers(cb: Column) -> Column:
    cit = cb["stdyDscr"]["citation"]
    idnos = F.filter(_arr(cit["titlStmt"]["IDNo"]), lambda i: F.coalesce(i["_agency"] != "DOI", F.lit(True)))
    uris = F.filter(F.transform(_arr(cit["holdings"]), lambda h: h["_URI"]), lambda u: u.isNotNull() & ~u.contains("doi.org"))
    out = F.concat(
        F.transform(idnos, lambda i: F.struct(_text(i["_VALUE"]).alias("value"), F.coalesce(i["_agency"], F.lit("Other")).alias("type"))),
        F.transform(uris, lambda u: F.struct(u.alias("value"), F.lit("URL").alias("type"))),
    )
    return model.nonempty(out)


def related_identifiers(cb: Column) -> Column:
    uris = F.filter(
        F.transform(_arr(cb["stdyDscr"]["citation"]["holdings"]), lambda h: h["_URI"]), lambda u: u.isNotNull()
    )
    refs = _arr(cb["references"])
    out = F.concat(
        F.transform(F.filter(uris, lambda u: ~u.contains("doi.org")), lambda u: model.strings(("value", u), ("type", "URL"), ("relation", "References"))),
        F.transform(F.filter(refs, lambda t: t != ""), lambda t: model.strings(("value", t), ("type", "Text"), ("relation", "References"))),
    )
    return F.when((F.size(uris) > 0) | (F.size(refs) > 0), out)


def sizes(cb: Column) -> Column:
    """Sizes of the described files, in document order."""
    return model.nonempty(cb["sizes"])


def formats(cb: Column) -> Column:
    """Each format followed by its ``format`` attribute, then an empty one per file name with an extension."""
    files = cb["fileDscr"]["fileTxt"]
    fmts = F.flatten(
        F.transform(
            _arr(files["fileFormat"]),
            lambda f: F.when(f["_format"].isNotNull(), F.array(f["_VALUE"], f["_format"])).otherwise(F.array(f["_VALUE"])),
        )
    )
    names = _arr(files["fileName"])
    derived = F.transform(F.filter(names, lambda n: normalize_space(n).contains(".")), lambda n: F.lit(""))
    return F.when((F.size(fmts) > 0) | (F.size(names) > 0), F.concat(F.transform(fmts, normalize_space), derived))


def versions(cb: Column) -> Column:
    vs = _arr(cb["stdyDscr"]["citation"]["verStmt"]["version"])
    out = F.transform(
        vs,
        lambda v: F.when(v["_version"].isNotNull(), v["_version"])
        .when(normalize_space(_text(v["_VALUE"])) != "", normalize_space(_text(v["_VALUE"])))
        .otherwise(F.lit("1.0")),
    )
    return model.nonempty(out)


def rights(cb: Column) -> Column:
    restr = _arr(cb["stdyDscr"]["dataAccs"]["useStmt"]["restrctn"])
    return model.nonempty(
        F.transform(restr, lambda r: model.strings(("value", normalize_space(_text(r["_VALUE"]))), ("lang", r["_lang"]), ("uri", None), ("identifier", None)))
    )


def descriptions(cb: Column) -> Column:
    doc_abs = _arr(cb["docDscr"]["citation"]["abstract"])
    info = cb["stdyDscr"]["stdyInfo"]
    study_abs = _arr(info["abstract"])
    notes = _arr(info["sumDscr"]["notes"])

    def desc(kind: str):
        return lambda d: model.strings(("value", normalize_space(_text(d["_VALUE"]))), ("lang", d["_lang"]), ("type", kind))

    out = F.concat(F.transform(F.concat(doc_abs, study_abs), desc("Abstract")), F.transform(notes, desc("Other")))
    return F.when((F.size(doc_abs) + F.size(study_abs) > 0) | F.coalesce(cb["has_summary"], F.lit(False)), out)


def geo_locations(cb: Column) -> Column:
    nations = _arr(cb["stdyDscr"]["stdyInfo"]["sumDscr"]["nation"])
    return model.nonempty(F.transform(nations, lambda n: F.struct(normalize_space(_text(n["_VALUE"])).alias("place"), n["_lang"].alias("lang"))))


def funding(cb: Column) -> Column:
    """Each funder with its nearest preceding and following sibling grant numbers; lone grants."""
    funders, grants = _arr(cb["funders"]), _arr(cb["grants"])

    def funder(f: Column) -> Column:
        siblings = F.filter(grants, lambda g: g["parent"] == f["parent"])
        before = F.filter(siblings, lambda g: g["place"] < f["place"])
        after = F.filter(siblings, lambda g: g["place"] > f["place"])
        nearest = F.array(F.try_element_at(before, F.lit(-1))["text"], F.get(after, 0)["text"])
        awards = F.filter(F.transform(nearest, normalize_space), lambda a: a.isNotNull() & (a != ""))
        return F.struct(
            normalize_space(f["text"]).alias("funder_name"),
            F.try_element_at(f["attributes"], F.lit("{}abbr")).alias("funder_id"),
            awards.alias("award_numbers"),
        )

    def lone(g: Column) -> Column:
        nobody = F.lit(None).cast("string")
        return F.struct(nobody.alias("funder_name"), nobody.alias("funder_id"), F.array(normalize_space(g["text"])).alias("award_numbers"))

    kind = model.RESOURCE["funding"].dataType
    out = F.when(F.size(funders) > 0, F.transform(funders, funder).cast(kind)).otherwise(F.transform(grants, lone).cast(kind))
    return model.nonempty(out)


def resource_of(cb: Column, xml: Column, header_id: Column, datestamp: Column) -> Column:
    """The resource of a parsed record.

    The header identifier and datestamp serve only as fallbacks, and only
    when the envelope is in the OAI namespace.
    """
    envelope = in_oai_envelope(xml)
    header_id = F.when(envelope, header_id).otherwise(F.lit(""))
    datestamp = F.when(envelope, datestamp)
    return model.resource(
        identifier=identifier(cb, header_id),
        creators=creators(cb),
        titles=titles(cb),
        publisher=publisher(cb),
        publication_year=publication_year(cb, datestamp),
        resource_type=resource_type(cb),
        subjects=subjects(cb),
        contributors=contributors(cb),
        dates=dates(cb),
        alternate_identifiers=alternate_identifiers(cb),
        related_identifiers=related_identifiers(cb),
        sizes=sizes(cb),
        formats=formats(cb),
        versions=versions(cb),
        rights=rights(cb),
        descriptions=descriptions(cb),
        geo_locations=geo_locations(cb),
        funding=funding(cb),
    )


def to_datacite(df: DataFrame) -> DataFrame:
    """Add ``header`` and ``resource`` to DDI records carrying ``xml``, ``oai_id`` and ``datestamp``."""
    df = with_codebook(df)
    res = resource_of(F.col("_cb"), F.col("xml"), F.col("oai_id"), F.col("datestamp"))
    head = model.header(
        normalize_space(F.col("oai_id")), normalize_space(F.col("datestamp")), F.col("set_specs"), F.when(F.col("is_deleted"), "deleted")
    )
    return df.withColumn("header", head).withColumn("resource", res).drop("_cb")
