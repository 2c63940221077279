"""Reading message payloads: UTF-8 repair and strictly typed JSON fields.

String fields are parsed as VARIANT so that a number or an object under a
string key is recognised as the wrong type instead of being turned into text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utf8_text(value: Column | str) -> Column:
    """Bytes as a UTF-8 string, with invalid sequences replaced by U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def lone_object_text(text: Column) -> Column:
    """The text if it starts with an object and nothing follows it, or null; what is inside isn't checked.

    Spark's parsers stop at the end of the first value.  Text after the object breaks at
    least one of the two wrappings: a closing bracket the object, a closing brace the
    array, anything else both.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"_": '), text, F.lit("}"))))
    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{") & (in_array == 1) & (in_object == 1), text)


def json_object_text(text: Column) -> Column:
    """The text if it is one JSON object and nothing else, or null; single quotes and a bare NaN are no JSON."""
    bad = F.from_json(text, "_bad string, _none string", {**_STRICT, "columnNameOfCorruptRecord": "_bad"}).getField("_bad")
    return F.when(lone_object_text(text).isNotNull() & bad.isNull(), text)


def parse_object(text: Column, schema: T.StructType) -> Column:
    """The fields of a text that is one JSON object and nothing else; otherwise every field is null."""
    return F.from_json(lone_object_text(text), schema, _STRICT)


def keep_computed(df: DataFrame, condition: Column) -> DataFrame:
    """As ``df.where(condition)``, for conditions on fields that were just parsed.

    Spark moves a filter below the projection that computes its columns, and so parses the
    text once more for every mention of a field.  It doesn't move a generator.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*df.columns)))))


def variant_type(v: Column) -> Column:
    """The JSON type of a VARIANT value: 'STRING', 'BIGINT', 'DOUBLE', 'DECIMAL(p,s)', 'OBJECT<...>', 'VOID', ..."""
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    """True when a VARIANT holds a JSON number (integer or decimal)."""
    t = variant_type(v)
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_json_integer(v: Column) -> Column:
    """True when a VARIANT holds a JSON integer."""
    return variant_type(v) == F.lit("BIGINT")


def is_json_string(v: Column) -> Column:
    """True when a VARIANT holds a JSON string."""
    return variant_type(v) == F.lit("STRING")


def variant_string(v: Column) -> Column:
    """The string held by a VARIANT, or null when it holds anything else."""
    return F.when(is_json_string(v), F.variant_get(v, "$", "string"))


def _checked(dtype: T.DataType) -> bool:
    """Types whose JSON value is type-checked through VARIANT rather than parsed directly."""
    return isinstance(dtype, (T.StringType, T.DoubleType, T.FloatType))


def lenient_schema(schema: T.StructType) -> T.StructType:
    """The decode schema with string and floating fields widened to VARIANT for type checks.

    A string field would otherwise take any JSON value as its text, and a
    floating field would take the words "NaN" and "Infinity"; integer fields
    already reject everything but JSON integers.
    """
    return T.StructType(
        [T.StructField(f.name, T.VariantType() if _checked(f.dataType) else f.dataType) for f in schema.fields]
    )


def typed_field(parsed: Column, field: T.StructField) -> Column:
    """One field of a struct parsed with :func:`lenient_schema`, back in its declared type."""
    value = parsed.getField(field.name)
    if isinstance(field.dataType, T.StringType):
        value = variant_string(value)
    elif _checked(field.dataType):
        value = F.when(is_json_number(value), F.try_variant_get(value, "$", field.dataType.simpleString()))
    return value.alias(field.name)


def decode_json(df: DataFrame, text: Column, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns, then one column per field of ``schema`` parsed from JSON object text.

    A null, malformed or non-object text gives null in every field.  A field
    whose JSON value is absent, null or of the wrong type is null by itself;
    keys match case-sensitively and unknown keys are ignored.  The fields are
    parsed together, in a projection of their own.
    """
    staged = df.select(*keep, parse_object(text, lenient_schema(schema)).alias("_parsed"))
    parsed = F.col("_parsed")
    return staged.select(*keep, *[typed_field(parsed, f) for f in schema.fields])
