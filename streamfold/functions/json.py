"""Typed fields from JSON record values.

Values are parsed once with ``from_json`` into a struct of ``variant``
fields.  A variant remembers the JSON type of each field, which lets the
jobs tell a string from a number or an explicit ``null`` from a missing
field, and a repeated field keeps its last occurrence.  Text that is not a
JSON object (unparseable, truncated, single-quoted, an array, a bare
literal, or a null value) is flagged through the corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# Strict JSON: no single quotes, no NaN/Infinity, no unquoted names.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
}

# Variant type names of JSON numbers: integers, then any number.
_INTEGER_TYPE = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_TYPE = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse_object(value: str | Column, fields: list[str]) -> Column:
    """Parse a JSON object into a struct of variant fields plus the corrupt flag."""
    schema = T.StructType([T.StructField(f, T.VariantType()) for f in fields]
                          + [T.StructField(CORRUPT, T.StringType())])
    v = F.col(value) if isinstance(value, str) else value
    return F.when(is_one_value(v), F.from_json(v, schema, JSON_OPTIONS))


def with_parsed(records: DataFrame, value: str, fields: list[str], columns: list[str]) -> DataFrame:
    """``columns`` and the parsed value as ``_j``.

    The generator keeps later filters and typed columns from each repeating the parse.
    """
    return records.select(*columns, F.explode(F.array(parse_object(value, fields))).alias("_j"))


def is_one_value(value: Column) -> Column:
    """True when text holds no more than one JSON value, with nothing after it.

    Spark's parsers stop at the end of the first value.  In brackets, anything that
    follows it adds an element or breaks the array; only a stray ``]`` would close the
    array early, and that breaks the same text in braces.
    """
    in_braces = F.get_json_object(F.concat(F.lit('{"v":'), value, F.lit("}")), "$.v").isNotNull()
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    return F.coalesce(alone & (~value.contains("]") | in_braces), F.lit(False))


def is_object(parsed: Column) -> Column:
    """True when the value parsed as a JSON object (never null)."""
    return F.coalesce(parsed.isNotNull() & parsed[CORRUPT].isNull(), F.lit(False))


def json_type(v: Column) -> Column:
    """Type name of a variant field: STRING, BIGINT, OBJECT<...>, VOID (null)..."""
    return F.schema_of_variant(v)


def string_or_number(v: Column) -> Column:
    """A JSON string as stored, a number as its decimal text, anything else null."""
    t = json_type(v)
    return F.when((t == "STRING") | t.rlike(_NUMBER_TYPE), F.try_variant_get(v, "$", "string"))


def string_only(v: Column) -> Column:
    """A JSON string as stored; any other type or absence gives null."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def integer_or_digits(v: Column, allow_minus: bool = True) -> Column:
    """A JSON integer, or a string of digits (optionally signed), as bigint."""
    t = json_type(v)
    is_int = t.rlike(_INTEGER_TYPE)
    s = F.try_variant_get(v, "$", "string")
    pattern = r"^-?[0-9]+\z" if allow_minus else r"^[0-9]+\z"
    return (F.when(is_int, F.try_variant_get(v, "$", "bigint"))
            .when((t == "STRING") & s.rlike(pattern), s.try_cast("bigint")))


def is_json_null(v: Column) -> Column:
    """True for an explicit JSON null (a present field whose value is null)."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def _string_or_null(v: Column) -> Column:
    return F.coalesce(json_type(v).isin("STRING", "VOID"), F.lit(True))


def string_array(v: Column) -> Column:
    """A JSON array of strings (or nulls) as array<string>; anything else gives null."""
    items = F.when(json_type(v).startswith("ARRAY"), F.try_variant_get(v, "$", "array<variant>"))
    return F.when(F.forall(items, _string_or_null), F.try_variant_get(v, "$", "array<string>"))


def string_map(v: Column) -> Column:
    """A JSON object of strings (or nulls) as map<string,string>; anything else gives null."""
    fields = F.when(json_type(v).startswith("OBJECT"), F.try_variant_get(v, "$", "map<string,variant>"))
    return F.when(F.forall(F.map_values(fields), _string_or_null), F.try_variant_get(v, "$", "map<string,string>"))


def object_field(v: Column, name: str) -> Column:
    """A field of a nested object variant as a variant (names may hold spaces)."""
    escaped = name.replace("\\", "\\\\").replace('"', '\\"')
    return F.when(json_type(v).startswith("OBJECT"),
                  F.try_variant_get(v, f'$["{escaped}"]', "variant"))
