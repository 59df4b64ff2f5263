"""Strict access to fields of a JSON document held as a VARIANT.

Spark's ``from_json`` is lenient: it turns a number into text for a string
field and accepts quoted numbers for numeric ones.  The record decoders here
need JSON types to be respected, so each field is read as a VARIANT and its
type is checked with ``schema_of_variant`` before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,\d+\)|FLOAT|DOUBLE)$"


# Follows the text in an array; text that closes the array early, or holds
# more than one value, moves it from its place.
_END = "\u241fend of document\u241f"


def parse_json_text(text: Column) -> Column:
    """VARIANT of a text that is one JSON value and nothing more; else null.

    Spark's parser stops after the first value, so the text is parsed as the
    first of two elements, and the second must be where it was put."""
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))
    whole = F.coalesce(F.try_variant_get(both, "$[1]", "string") == _END, F.lit(False))
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def parse_utf8_json(value: Column) -> Column:
    """VARIANT of a BINARY holding UTF-8 JSON text; null when the bytes are not
    valid UTF-8 or not valid JSON."""
    return F.when(F.is_valid_utf8(value), parse_json_text(value.cast("string")))


def is_object(v: Column) -> Column:
    """True for a JSON object, false otherwise (also for a null VARIANT)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path``; SQL null when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def vtype(fv: Column) -> Column:
    return F.schema_of_variant(fv)


def is_absent(fv: Column) -> Column:
    """Missing, or present as JSON null."""
    return fv.isNull() | F.coalesce(F.is_variant_null(fv), F.lit(False))


def string_value(fv: Column) -> tuple[Column, Column]:
    """(value, ok) of a field that must be a JSON string when present."""
    ok = is_absent(fv) | (vtype(fv) == "STRING")
    return F.when(~is_absent(fv), F.try_variant_get(fv, "$", "string")), ok


def double_value(fv: Column) -> tuple[Column, Column]:
    """(value, ok) of a field that must be a JSON number when present."""
    ok = is_absent(fv) | vtype(fv).rlike(_NUMERIC)
    return F.when(~is_absent(fv), F.try_variant_get(fv, "$", "double")), ok


def float_value(fv: Column) -> tuple[Column, Column]:
    """(value, ok) of a JSON number read as FLOAT, through its decimal text
    (the way a printed number is parsed), not through DOUBLE."""
    ok = is_absent(fv) | vtype(fv).rlike(_NUMERIC)
    return F.when(~is_absent(fv), F.to_json(fv).try_cast("float")), ok


def integer_value(fv: Column, sql_type: str) -> tuple[Column, Column]:
    """(value, ok) of a JSON number that must equal an integer within the range
    of ``sql_type`` ('int' or 'bigint').  ``1013.0`` gives 1013; ``1013.25``,
    quoted numbers and out-of-range numbers are not ok."""
    t = vtype(fv)
    as_int = F.try_variant_get(fv, "$", sql_type)
    as_dbl = F.try_variant_get(fv, "$", "double")
    integral_dbl = (t == "DOUBLE") & (as_dbl == F.floor(as_dbl))
    from_dbl = F.when(integral_dbl, as_dbl.try_cast(sql_type))
    value = F.when(t.rlike(_INTEGRAL), as_int).when(integral_dbl, from_dbl)
    present_ok = value.isNotNull()
    ok = is_absent(fv) | F.coalesce(present_ok, F.lit(False))
    return F.when(~is_absent(fv), value), ok
