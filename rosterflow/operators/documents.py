"""Strict JSON parsing with an explicit schema. Each row is parsed once, and malformed documents become null."""

from __future__ import annotations

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from rosterflow.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parsers ignore trailing content after the first value. To detect it, the input is parsed as the first of two
# array elements and is valid only if the second is an object with this random key, which the input cannot forge.
_SENTINEL_KEY = f"end_{uuid4().hex}"

# Type tagging encodes the string "a" as ":a" and the number 1.0 as "1.0:". A tagged value can be read as a string and
# reparsed without losing numeric precision or mistaking a string that contains JSON for an object.
_STRING_CONTENT_PATTERN = r'((?:[^"\\]++|\\.)*+)'
_TAG_SUBSTITUTION = (rf'"{_STRING_CONTENT_PATTERN}"|(-?\d[\d.eE+-]*+)', '"$2:$1"')
_UNTAG_SUBSTITUTION = (rf'(?:(")|"([^":]++)):{_STRING_CONTENT_PATTERN}"', "$1$2$3$1")


def with_flat_object(
    rows: DataFrame, text: ColumnOrName, schema: str, name: str
) -> DataFrame:
    """Add column `name` with a JSON object's top-level values as a struct or map of strings, or null if invalid."""
    data_type = DataType.fromDDL(schema)
    return _with_parsed_object(
        rows,
        from_json(
            _wrap_with_sentinel(text),
            _sentinel_array_type(data_type),
            _STRICT_JSON_OPTIONS,
        ),
        data_type,
        name,
    )


def with_nested_object(
    rows: DataFrame,
    text: ColumnOrName,
    schema: str,
    name: str,
    objects: Collection[str] = (),
) -> DataFrame:
    """Add column `name` with `text` parsed as a nested struct of strings, or null if it is not a valid JSON object.

    A type mismatch nulls only the affected value, and duplicate keys resolve to the last value. Fields listed in
    `objects` hold the raw JSON of their value if it is an object.

    Variant parsing handles most inputs in one pass, but it rejects duplicate keys and rounds high-precision numbers.
    Those cases fall back to parsing one nesting level at a time.
    """
    data_type = StructType.fromDDL(schema)
    wrapped_df = rows.withColumn("_text", _wrap_with_sentinel(text))
    is_valid_json = from_json(
        "_text", "array<struct<>>", _STRICT_JSON_OPTIONS
    ).isNotNull()
    parsed_pair = when(
        is_valid_json,
        expr(
            _parse_tagged_sql(
                _regexp_replace_sql("_text", *_TAG_SUBSTITUTION),
                _sentinel_array_type(data_type),
                objects,
            )
        ),
    )
    if not objects:
        pair_ddl = (
            f"array<struct<{_sentinel_array_type(data_type).elementType.toDDL()}>>"
        )
        parsed_pair = coalesce(
            try_variant_get(try_parse_json("_text"), "$", pair_ddl), parsed_pair
        )
    return _with_parsed_object(wrapped_df, parsed_pair, data_type, name).drop("_text")


def _wrap_with_sentinel(text: ColumnOrName) -> Column:
    return concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}":""}}]'))


def _sentinel_array_type(data_type: DataType) -> ArrayType:
    return ArrayType(
        StructType(list(data_type)).add(_SENTINEL_KEY, "string")
        if isinstance(data_type, StructType)
        else data_type
    )


def _with_parsed_object(
    rows: DataFrame, parsed_pair: Column, data_type: DataType, name: str
) -> DataFrame:
    # The generator blocks predicate pushdown, which would otherwise duplicate the parse expression in each filter.
    parsed_df = rows.withColumn("_pair", explode(array(parsed_pair)))
    payload = (
        col("_pair")[0].dropFields(_SENTINEL_KEY)
        if isinstance(data_type, StructType)
        else col("_pair")[0]
    )
    return parsed_df.withColumn(
        name, when(get("_pair", 1)[_SENTINEL_KEY].isNotNull(), payload)
    ).drop("_pair")


def _regexp_replace_sql(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, r'{pattern}', r'{replacement}')"


def _parse_tagged_sql(
    value_sql: str, data_type: DataType, objects: Collection[str]
) -> str:
    """Build a SQL expression that parses the tagged string `value_sql` as `data_type`."""
    if isinstance(data_type, ArrayType):
        items_sql = f"from_json(IF(startswith({value_sql}, '['), {value_sql}, NULL), 'array<string>')"
        return f"transform({items_sql}, item -> {_parse_tagged_sql('item', data_type.elementType, objects)})"
    if not isinstance(data_type, StructType):
        return f"IF(startswith({value_sql}, ':'), substring({value_sql}, 2), btrim({_regexp_replace_sql(value_sql, *_UNTAG_SUBSTITUTION)}, ':'))"

    def build_field_sql(name: str) -> str:
        field_ref = f"fields.`:{name}`"
        if name in objects:
            return f"IF(startswith({field_ref}, '{{'), {_regexp_replace_sql(field_ref, *_UNTAG_SUBSTITUTION)}, NULL)"
        return _parse_tagged_sql(field_ref, data_type[name].dataType, objects)

    string_fields_ddl = ", ".join(f"`:{name}`: string" for name in data_type.names)
    typed_fields_sql = ", ".join(
        f"{build_field_sql(name)} AS `{name}`" for name in data_type.names
    )
    struct_sql = f"transform(array(from_json({value_sql}, 'struct<{string_fields_ddl}>')), fields -> struct({typed_fields_sql}))[0]"
    return f"IF(startswith({value_sql}, '{{'), {struct_sql}, NULL)"
