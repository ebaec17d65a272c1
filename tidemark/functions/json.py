"""Schemaless JSON documents as Spark expressions.

Payloads stay JSON text on the wire and in state; they are parsed into Spark's
``VARIANT`` type only where a value is read. Everything here is a JVM-side
expression, so it runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 8259 white space.
JSON_WS = " \t\n\r"

# Kinds reported for a JSON value.
KINDS = ("null", "string", "number", "boolean", "object", "array")

# The default document attached to a fact whose key has no dimension record:
# six sections whose 46 leaves are all present and null, and an empty ``cm``.
SKELETON_SECTIONS = {
    "header": ["correlationId", "systemId", "extractionDate", "topicName"],
    "device": ["domainName", "insertedDate", "lastModifiedDate", "name", "description",
               "owner", "attributeSchemaName", "category", "key", "id"],
    "general": ["NRO_CONTRATO", "NOME_ANTIGO", "NOME_PLATAFORMA", "RESPONSAVEL",
                "SITE_CRITICO", "STATUS", "STS_CRITICO", "STS_SITE_VIP", "VENDOR"],
    "location": ["AREA_OPERACIONAL", "BAIRRO", "CRO_1", "ESTADO", "GERENCIA", "MUNICIPIO",
                 "NOME_SITE", "REGIONAL", "RUA", "SIGLA_MUNICIPIO", "SIGLA_UF", "SITE"],
    "topology": ["CNL", "CONCENTRADOR", "DDD", "DESCRICAO", "DESCRICAO_GRUPO_HARDWARE",
                 "DESCRICAO_HARDWARE", "DEVICENAME", "HOSTNAME", "IP", "MODELO", "REDE"],
    "cm": [],
}

SKELETON_JSON = json.dumps(
    {section: {leaf: None for leaf in leaves} for section, leaves in SKELETON_SECTIONS.items()},
    separators=(",", ":"),
)

# Leaf paths of the skeleton, e.g. ``topology.HOSTNAME``.
SKELETON_LEAVES = [f"{s}.{leaf}" for s, leaves in SKELETON_SECTIONS.items() for leaf in leaves]

_PATH_RE = re.compile(r"^\$((\.[^.\[\]*?()@'\"$]+)|(\[\d+\]))*$")


def check_path(path: str) -> str:
    """Validate a key path: ``$`` then ``.name`` and ``[n]`` steps only.

    Names are case-sensitive. Wildcards, filters and recursive descent are
    rejected rather than silently treated as literal names.
    """
    if not isinstance(path, str) or not _PATH_RE.match(path) or ".." in path:
        raise ValueError(f"unsupported JSON path: {path!r}")
    return path


def _ws_trim(c: Column) -> Column:
    return F.trim(c, F.lit(JSON_WS))


# Appended after the payload inside an array; see :func:`decode`.
_SENTINEL = "\u0000tidemark-end\u0000"
_SENTINEL_JSON = json.dumps(_SENTINEL)


def decode(value: Column) -> Column:
    """Parse a payload into a VARIANT object, or null when it is not exactly one JSON object.

    Strict JSON: no comments, single quotes, trailing commas or NaN literals
    (the parser refuses those), white space allowed around the object. The
    parser stops after the first complete value, so the payload is parsed as
    the first element of an array closed by a sentinel string: the payload is
    one value exactly when the array parses with the sentinel as its second
    and last element. One parse per payload. Repeated field names keep their
    last value (session setting, see :func:`tidemark.session.prepare`).
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), value, F.lit("," + _SENTINEL_JSON + "]")))
    tail_ok = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL)) & \
        F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    is_object = _ws_trim(value).startswith("{")
    return F.when(is_object & tail_ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def with_doc(df, value: str = "value", name: str = "doc"):
    """Add the decoded document as column ``name``, parsed once per row.

    The parse sits in a one-element generator so the optimizer cannot copy it
    into filters pushed below, which would parse every payload again.
    """
    return df.select("*", F.explode(F.array(decode(F.col(value)))).alias(name))


# Head of a variant's type name and the JSON kind it stands for; any other
# head (BIGINT, DECIMAL, DOUBLE, ...) is a number.
_KIND_OF_TYPE = {"VOID": "null", "OBJECT": "object", "ARRAY": "array",
                 "STRING": "string", "BOOLEAN": "boolean"}


def json_kind(v: Column) -> Column:
    """JSON kind of a VARIANT value: null, string, number, boolean, object or array.

    SQL NULL (an absent value) stays SQL NULL. The kind is read from the head
    of the value's type name, so one lookup covers every kind.
    """
    head = F.split(F.schema_of_variant(v), "<", 2).getItem(0)
    kinds = F.create_map(*[F.lit(x) for pair in _KIND_OF_TYPE.items() for x in pair])
    return F.when(v.isNotNull(), F.coalesce(F.element_at(kinds, head), F.lit("number")))


def extract(doc: Column, path: str) -> Column:
    """The VARIANT value at ``path``; SQL NULL when a step finds nothing."""
    return F.try_variant_get(doc, check_path(path), "variant")


def string_at(doc: Column, path: str) -> Column:
    """The string at ``path``, unchanged; null when absent, JSON null or not a string.

    Numbers are never turned into text.
    """
    v = extract(doc, path)
    return F.when(json_kind(v) == "string", F.try_variant_get(v, "$", "string"))


def number_at(doc: Column, path: str) -> Column:
    """The JSON number at ``path`` as a double; null for anything else."""
    v = extract(doc, path)
    return F.when(json_kind(v) == "number", F.try_variant_get(v, "$", "double"))


def integer_at(doc: Column, path: str) -> Column:
    """The JSON integer at ``path`` as a bigint; null for fractions and non-numbers."""
    v = extract(doc, path)
    as_long = F.try_variant_get(v, "$", "bigint")
    as_dec = F.try_variant_get(v, "$", "decimal(38,6)")
    return F.when(
        (json_kind(v) == "number") & as_long.isNotNull()
        & (as_dec == as_long.cast("decimal(38,6)"))
        & (F.try_variant_get(v, "$", "double") == as_long.cast("double")),
        as_long,
    )


def upper_key(text: Column) -> Column:
    """Locale-independent Unicode full upper-casing (``ß`` becomes ``SS``)."""
    return F.upper(text)


def dimension_key(doc: Column, path: str) -> tuple[Column, Column]:
    """Key and reject reason of a dimension record.

    The key is the whole string at ``path`` upper-cased, never trimmed or
    split; the empty string is a valid key. Reasons: ``malformed``,
    ``key_missing``, ``key_null``, ``key_not_string``.
    """
    v = extract(doc, path)
    kind = json_kind(v)
    reason = (
        F.when(doc.isNull(), F.lit("malformed"))
        .when(v.isNull(), F.lit("key_missing"))
        .when(kind == "null", F.lit("key_null"))
        .when(kind != "string", F.lit("key_not_string"))
    )
    key = F.when(reason.isNull(), upper_key(F.try_variant_get(v, "$", "string")))
    return key, reason


def fact_key(doc: Column, path: str, delimiter: str = "/") -> tuple[Column, Column]:
    """Key and reject reason of a fact record.

    The key is the text before the first ``delimiter`` upper-cased; a string
    starting with the delimiter gives the empty key. Reasons as for
    :func:`dimension_key` plus ``no_delimiter``.
    """
    if not delimiter:
        raise ValueError("delimiter must be a non-empty string")
    v = extract(doc, path)
    kind = json_kind(v)
    text = F.try_variant_get(v, "$", "string")
    reason = (
        F.when(doc.isNull(), F.lit("malformed"))
        .when(v.isNull(), F.lit("key_missing"))
        .when(kind == "null", F.lit("key_null"))
        .when(kind != "string", F.lit("key_not_string"))
        .when(F.instr(text, delimiter) == 0, F.lit("no_delimiter"))
    )
    raw = F.substring_index(text, delimiter, 1)
    key = F.when(reason.isNull(), upper_key(raw))
    return key, reason


def raw_fact_spelling(doc: Column, path: str, delimiter: str = "/") -> Column:
    """The text before the first delimiter, before upper-casing (null when unusable)."""
    text = string_at(doc, path)
    return F.when(F.instr(text, delimiter) > 0, F.substring_index(text, delimiter, 1))


def encode(doc: Column) -> Column:
    """Compact JSON text of a VARIANT document, keeping nulls and empty containers."""
    return F.to_json(doc)


def compact(value: Column) -> Column:
    """JSON text without white space outside its strings; everything else stays as written."""
    return F.regexp_replace(value, r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|[ \t\r\n]++', "$1")


# The tokens of a JSON text: strings, numbers, and whatever lies between them.
_TOKENS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[-0-9][-+.0-9eE]*+|[^-"0-9]++'

# Begins a string that stands for a number; no payload is expected to hold it.
_NUMBER_MARK = r"\u0000tidemark-number:"


def exact(value: Column) -> Column:
    """Parse a payload into a VARIANT that keeps every number as written.

    A VARIANT rounds numbers beyond 38 digits and loses those beyond a double, so numbers
    go in as marked strings. Write such a document, or a part of it, with
    :func:`exact_text`; its other values read as usual.
    """
    def marked(token: Column) -> Column:
        number = F.concat(F.lit('"' + _NUMBER_MARK), token, F.lit('"'))
        return F.when(token.rlike("^[-0-9]"), number).otherwise(token)

    tokens = F.regexp_extract_all(value, F.lit(_TOKENS), F.lit(0))
    return F.try_parse_json(F.array_join(F.transform(tokens, marked), ""))


def exact_text(doc: Column) -> Column:
    """Compact JSON text of a document read with :func:`exact`, its numbers as written."""
    mark = '"' + _NUMBER_MARK.replace("\\", r"\\") + '([^"]++)"'
    return F.regexp_replace(F.to_json(doc), mark, "$1")


def plain_numbers(value: Column) -> Column:
    """Compact JSON text with each number as its digits and a power of ten: ``1e2``, ``100.0`` -> ``1e2``.

    Texts of equal values are equal, however their numbers were written and however large.
    """
    def plain(token: Column) -> Column:
        part = [F.regexp_extract(token, r"^(-?)([0-9]+)\.?([0-9]*)[eE]?([+-]?[0-9]*)$", i) for i in range(1, 5)]
        digits = F.regexp_replace(F.concat(part[1], part[2]), "^0+", "")
        kept = F.regexp_replace(digits, "0+$", "")
        power = (F.coalesce(part[3].try_cast("bigint"), F.lit(0)) - F.length(part[2])
                 + F.length(digits) - F.length(kept))
        number = F.when(kept == "", F.lit("0")).otherwise(F.concat(part[0], kept, F.lit("e"), power.cast("string")))
        return F.when(token.rlike("^[-0-9]"), number).otherwise(token)

    tokens = F.regexp_extract_all(value, F.lit(_TOKENS), F.lit(0))
    return F.array_join(F.transform(tokens, plain), "")


def as_received(value: Column) -> Column:
    """The text of a payload that holds one object, with every number as it was written."""
    return _ws_trim(value)


def body_without(doc: Column, field: str, value: Column) -> Column:
    """JSON text of an object document without its top-level ``field``.

    Only the exact, case-sensitive top-level name is removed; other case
    variants and nested fields of that name stay. ``value`` is the payload that
    ``doc`` was read from; without the field its text stays as received, and with
    it every number does.
    """
    has = F.try_variant_get(doc, "$" + _name_step(field), "variant").isNotNull()
    as_map = exact(value).try_cast("map<string,variant>")
    kept = F.map_filter(as_map, lambda k, _v: k != F.lit(field))
    return F.when(has, exact_text(kept)).otherwise(as_received(value))


def _name_step(field: str) -> str:
    if re.fullmatch(r"[A-Za-z0-9_]+", field):
        return "." + field
    return "[" + json.dumps(field).replace('"', "'") + "]"


def open_field(body_json: Column, field: str) -> Column:
    """A JSON object text up to the value of a new last member ``field``."""
    stem = F.substring(body_json, F.lit(1), F.length(body_json) - 1)
    sep = F.when(F.rtrim(stem, F.lit(JSON_WS)) == "{", F.lit("")).otherwise(F.lit(","))
    return F.concat(stem, sep, F.lit(json.dumps(field) + ":"))


def append_field(body_json: Column, field: str, value_json: Column) -> Column:
    """Append ``"field": value`` as the last member of a JSON object text."""
    return F.concat(open_field(body_json, field), value_json, F.lit("}"))
