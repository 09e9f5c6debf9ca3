"""Message payload expressions: events to JSON and back.

A payload is one flat UTF-8 JSON object with the eight event fields. Readers
must cope with what publishers really send: numbers where text is expected,
bare ``NaN`` tokens for missing values, extra members, and payloads that are
not objects at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# The eight event fields of a payload, in the order of the CSV header.
EVENT_FIELDS = (
    "user_id",
    "event_type",
    "timestamp",
    "song_id",
    "song_title",
    "artist_name",
    "device",
    "location",
)

PAYLOAD_SCHEMA = StructType([StructField(name, StringType()) for name in EVENT_FIELDS])

_JSON_RULES = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

# How Spark renders a bare NaN token read into a text field.
_NAN_AS_TEXT = '"NaN"'


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def encode_event_json(*fields: str) -> Column:
    """JSON object text of the event fields; a NULL becomes JSON ``null``."""
    names = fields or EVENT_FIELDS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def payload_text(value: Column | str) -> Column:
    """The payload bytes read as UTF-8 text."""
    return _c(value).cast("string")


def _event_object(text: Column) -> Column:
    """The fields of a text that is exactly one JSON object, else NULL.

    The parser stops after one value and ignores what follows. Inside an array
    everything up to the closing bracket is read, so trailing text and further
    objects show. Text that closes the bracket itself fails the same test
    inside an object.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(PAYLOAD_SCHEMA), _JSON_RULES)
    member = StructType([StructField("v", PAYLOAD_SCHEMA), StructField("_unparsed", StringType())])
    inside = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit("}")), member, _JSON_RULES | {"columnNameOfCorruptRecord": "_unparsed"}
    )
    closed = ~F.contains(text, F.lit("]")) | inside["_unparsed"].isNull()
    return F.when(text.rlike(r"^\s*\{") & (F.size(alone) == 1) & closed, alone[0])


def _member_text(text: Column, parsed: Column, name: str) -> Column:
    """A member as text; a number with a fraction or exponent as it was written."""
    value = parsed[name]
    number = F.regexp_extract(text, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    rewritten = value.rlike(r"^-?[0-9]+\.?[0-9]*(E-?[0-9]+)?$") & value.rlike("[.E]")
    same = value.try_cast("double") == number.try_cast("double")
    return F.when(value == F.lit(_NAN_AS_TEXT), None).when(rewritten & same, number).otherwise(value)


def parse_payload(value: Column | str) -> Column:
    """Payload bytes as a struct of their ``text`` and, if that is one JSON object, its ``event`` fields."""
    text = payload_text(value)
    return F.struct(text.alias("text"), _event_object(text).alias("event"))


def parse_once(value: Column | str) -> Column:
    """``parse_payload`` as the two columns ``text`` and ``event``, evaluated once a row.

    A generator of one row: the optimizer moves filters and projections on its
    result only up to it, so none of them repeats the parse.
    """
    return F.inline(F.array(parse_payload(value)))


def payload_fields(text: Column, event: Column) -> list[Column]:
    """The eight fields and the two flags of a payload, from its text and event object.

    The fields are text (a JSON number keeps its JSON text; ``null``, ``NaN``
    and missing members are NULL), ``is_event`` says that the payload is a JSON
    object, and ``bad_payload`` is the text of a non-empty payload that is not.
    """
    bad = F.when(event.isNull() & (F.length(text) > 0), text)
    members = [_member_text(text, event, name).alias(name) for name in EVENT_FIELDS]
    return [*members, event.isNotNull().alias("is_event"), bad.alias("bad_payload")]


def json_members(text: Column | str) -> Column:
    """All top-level members of a JSON object text, as a map from names to values of any type."""
    return F.from_json(_c(text), "map<string,variant>", _JSON_RULES)


def json_type(value: Column | str) -> Column:
    """``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``; a bare ``NaN`` counts as ``null``."""
    kind = F.regexp_extract(F.schema_of_variant(_c(value)), "^[A-Z]+", 0)
    missing = (kind == "VOID") | ((kind == "DOUBLE") & F.isnan(F.try_variant_get(_c(value), "$", "double")))
    named = F.when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind))
    return F.when(missing | kind.isNull(), "null").otherwise(F.coalesce(named, F.lit("number")))


def decode_event_payload(value: Column | str) -> Column:
    """Payload bytes as one struct of the eight fields and flags, for a few rows or a single use."""
    parsed = parse_payload(value)
    return F.struct(*payload_fields(parsed["text"], parsed["event"]))


def _is_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value; see ``_event_object`` for the two frames."""
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    one = F.try_variant_get(alone, "$[0]", "variant").isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()
    return F.coalesce(one & inside.isNotNull(), F.lit(False))


def payload_reason(value: Column | str) -> Column:
    """Why a payload is not an event object, or NULL when it is one.

    ``null`` for a missing value, ``empty`` for zero bytes, ``not_json`` for
    text that is not JSON (white space alone included) and ``not_object`` for
    JSON arrays, scalars and ``null``.
    """
    raw = _c(value)
    text = payload_text(raw)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(F.length(raw) == 0, F.lit("empty"))
        .when(_event_object(text).isNotNull(), F.lit(None).cast("string"))
        .when(_is_json(text), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )
