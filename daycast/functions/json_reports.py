"""JSON report messages: strict decoding and encoding as Spark column expressions.

A message value is UTF-8 JSON such as
``{"date":"2000-01-01","station":"A","degrees":40.5,"raining":1}``.
Decoding is strict about JSON types, so that dirty messages give nulls instead
of coerced values:

* anything that is not valid UTF-8 or not a JSON object gives four nulls;
* ``station`` must be a JSON string and is kept exactly as written;
* ``date`` must be a string ``yyyy-MM-dd`` naming a real calendar day;
* ``degrees`` may be any JSON number, including the ``NaN`` token;
* ``raining`` must be a JSON integer (``true``, ``1.0`` or ``"1"`` give null);
* a missing field, JSON null or another JSON type gives null for that field.

Most messages are written plainly: the four fields in the order above, without spaces or
escapes. One regular expression recognises these, and their fields are cut out of the
text. Any other value is parsed once with ``from_json`` into VARIANT fields, so each field's
JSON type can be checked with ``schema_of_variant`` before it is read; this takes several
times as long and gives the same fields. All of it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARSE_SCHEMA = (
    "array<struct<station VARIANT, date VARIANT, degrees VARIANT, raining VARIANT, _end INT>>"
)
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
}

# Variant type names (as schema_of_variant prints them) that count as JSON integers.
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# Variant type names that count as JSON numbers besides the integers and DECIMAL(p,s).
_FLOAT_KINDS = ["FLOAT", "DOUBLE"]

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A report in its plain form. Numbers that a cast might read otherwise than the JSON parser
# (long ones, exponents, negative zero) are left to the parser.
_PLAIN_REPORT = (
    r'\A\{"date":"[0-9]{4}-[0-9]{2}-[0-9]{2}","station":"[^"\\\x00-\x1f]*+",'
    r'"degrees":(?:0|-?[1-9][0-9]{0,8})(?:\.[0-9]{1,20})?,"raining":(?:0|-?[1-9][0-9]{0,8})\}\z'
)


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to DATE; null unless it names a real calendar day."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def _kind(field: Column) -> Column:
    return F.schema_of_variant(field)


def _is_number(kind: Column) -> Column:
    return kind.isin(_INTEGER_KINDS + _FLOAT_KINDS) | kind.startswith("DECIMAL")


def parse_json_value(value: Column) -> Column:
    """Parse message bytes into a struct of VARIANT fields; null unless they are one JSON object.

    The parser stops after the first value and ignores what follows it. So the text is
    read as the first element of an array that a marker closes: with anything but one
    value in the text, the marker is not the second element.
    """
    text = value.cast("string")
    closed = F.concat(F.lit("["), F.when(F.is_valid_utf8(text), text), F.lit(',{"_end":1}]'))
    parsed = F.from_json(closed, _PARSE_SCHEMA, _PARSE_OPTIONS)
    whole = lambda x: F.when((F.size(x) == 2) & (F.get(x, F.lit(1))["_end"] == 1), F.get(x, F.lit(0)))
    return F.get(F.transform(F.array(parsed), whole), F.lit(0))


def json_is_object(value: Column, parsed: Column | None = None) -> Column:
    """True when the bytes are valid UTF-8 holding one well-formed JSON object."""
    parsed = parse_json_value(value) if parsed is None else parsed
    return parsed.isNotNull().alias("is_object")


def report_fields(parsed: Column) -> Column:
    """``struct<station, date, degrees, raining>`` from a value parsed by :func:`parse_json_value`."""
    station_v, date_v = parsed["station"], parsed["date"]
    degrees_v, raining_v = parsed["degrees"], parsed["raining"]
    station = F.when(_kind(station_v) == "STRING", F.variant_get(station_v, "$", "string"))
    date_text = F.when(_kind(date_v) == "STRING", F.variant_get(date_v, "$", "string"))
    degrees = F.when(_is_number(_kind(degrees_v)), F.try_variant_get(degrees_v, "$", "double"))
    raining = F.when(
        _kind(raining_v).isin(_INTEGER_KINDS), F.try_variant_get(raining_v, "$", "int")
    )
    return F.struct(
        station.alias("station"),
        iso_date(date_text).alias("date"),
        degrees.alias("degrees"),
        raining.alias("raining"),
    )


def plain_report_fields(value: Column) -> Column:
    """``struct<station, date, degrees, raining>`` of a plainly written report; null for any other value."""
    text = value.cast("string")
    date = F.substring(text, len('{"date":"') + 1, 10).try_cast("date")
    numbers = F.substring_index(text, '"degrees":', -1)
    fields = F.struct(
        F.substring_index(F.substring_index(text, '"', 8), '"', -1).alias("station"),
        date.alias("date"),
        F.substring_index(numbers, ",", 1).try_cast("double").alias("degrees"),
        F.substring_index(F.substring_index(numbers, ":", -1), "}", 1).try_cast("int").alias("raining"),
    )
    return F.when(F.is_valid_utf8(text) & text.rlike(_PLAIN_REPORT) & date.isNotNull(), fields)


def decode_json_report(value: Column) -> Column:
    """Decode one JSON message value into ``struct<station, date, degrees, raining>``.

    For whole tables prefer :func:`decode_json_frame`, which parses each value
    exactly once.
    """
    return report_fields(parse_json_value(value))


def decode_json_frame(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus station, date, degrees and raining decoded from ``value``.

    Only values that are not written plainly are parsed, once and in a projection of their
    own; the fields are then read inside a one-row ``inline`` generator. The generator
    keeps later filters on the decoded fields where they are written, so the
    optimizer cannot copy the parse below an exchange (for example the
    round-robin spread of a small scan) or evaluate it twice.
    """
    plain = df.select(*keep, F.col(value).alias("_value"), plain_report_fields(F.col(value)).alias("_plain"))
    other = F.when(F.col("_plain").isNull(), parse_json_value(F.col("_value")))
    parsed = plain.select(*keep, "_plain", other.alias("_parsed"))
    return parsed.select(*keep, F.inline(F.array(F.coalesce("_plain", report_fields(F.col("_parsed"))))))


def encode_json_report(
    station: Column, date: Column, degrees: Column, raining: Column
) -> Column:
    """Encode report columns as UTF-8 JSON bytes.

    Keys come in the order date, station, degrees, raining; null fields are left
    out. Non-finite degrees are written as the bare tokens ``NaN``, ``Infinity``
    and ``-Infinity`` (``to_json`` would quote them, which would turn them into
    strings for a strict reader). A quoted token cannot come from inside the
    station text, where ``to_json`` escapes every quote.
    """
    text = F.to_json(
        F.struct(
            date.alias("date"),
            station.alias("station"),
            degrees.alias("degrees"),
            raining.alias("raining"),
        )
    )
    text = F.regexp_replace(text, r'"degrees":"(NaN|Infinity|-Infinity)"', '"degrees":$1')
    return F.encode(text, "UTF-8")
