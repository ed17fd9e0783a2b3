"""Strict type conversions for JSON values stored as variants.

Spark's built-in casts are too lenient for validation: they coerce 12 to a string and truncate 15.5 to 15.
These functions check the JSON type first and return null on a mismatch. A missing key is SQL null,
which is distinct from a JSON null.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    concat,
    create_map,
    expr,
    lit,
    map_concat,
    map_filter,
    map_keys,
    octet_length,
    regexp_extract,
    schema_of_variant,
    struct,
    substr,
    timestamp_seconds,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from gondola.functions.local_time import parse_iso_timestamp
from gondola.functions.text import WHITE_SPACE

# Maps a scalar variant's schema to its JSON type; all other scalars are numbers.
_SCALAR_TYPES = "map('BOOLEAN', 'boolean', 'STRING', 'string', 'VOID', 'null')"

# Range of Unix seconds covering the years 1 to 9999.
_UNIX_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

# Per scalar type, a SQL predicate that is true if the variant {0} can be cast to it losslessly.
_TYPE_CHECK_SQL = {
    StringType(): "schema_of_variant({0}) = 'STRING'",
    BooleanType(): "schema_of_variant({0}) = 'BOOLEAN'",
    DoubleType(): "left(schema_of_variant({0}), 2) IN ('BI', 'DE', 'DO')",
    LongType(): "left(schema_of_variant({0}), 2) IN ('BI', 'DE', 'DO') AND try_cast({0} AS double) % 1 = 0",
}


def json_type(value: Column) -> Column:
    """Return the JSON type name: array, boolean, null, number, object or string."""
    # Detect objects and arrays with a shallow cast, since schema inference would traverse all nested values.
    return (
        when(value.try_cast("struct<>").isNotNull(), "object")
        .when(value.try_cast("array<struct<>>").isNotNull(), "array")
        .when(
            value.isNotNull(),
            coalesce(expr(_SCALAR_TYPES)[schema_of_variant(value)], lit("number")),
        )
    )


def members(value: Column) -> Column:
    """Convert a JSON object to a map; null for any other JSON value."""
    return value.try_cast("map<string,variant>")


def has_any_key(value: Column, keys: Iterable[str]) -> Column:
    """Return whether an object has any of ``keys``, even with a JSON null value; false for non-objects."""
    # Looking up a missing key by path throws an exception inside Spark, which is much slower than listing the keys.
    object_keys = map_keys(value.try_cast("map<string,struct<>>"))
    return arrays_overlap(object_keys, array(*map(lit, keys))).eqNullSafe(True)


def merge_json_fields(value: Column, text: Column, **fields: Column) -> Column:
    """Add or overwrite ``fields`` in ``text``, the compact JSON of ``value``. Non-objects are returned unchanged."""
    retained_fields = map_filter(members(value), lambda key, _: ~key.isin(*fields))
    new_fields = create_map(
        *[
            part
            for key, col in fields.items()
            for part in (lit(key), col.cast("variant"))
        ]
    )
    # An existing key either appears literally in the text or contains an escape sequence.
    may_have_key = reduce(
        or_, [text.contains(f'"{key}"') for key in fields], text.contains("\\")
    )
    # The keys are almost always new, so appending them to the text avoids re-serializing the object.
    fields_json = to_json(
        struct(*[col.alias(key) for key, col in fields.items()])
    ).cast("binary")
    # Strip the closing brace by byte offset, which avoids counting characters.
    json_prefix = substr(text.cast("binary"), lit(1), octet_length(text) - 1)
    appended = concat(json_prefix, lit(b","), substr(fields_json, lit(2))).cast(
        "string"
    )
    return (
        when(~text.startswith("{"), text)
        .when(
            (may_have_key & has_any_key(value, fields)) | (text == "{}"),
            to_json(map_concat(retained_fields, new_fields)),
        )
        .otherwise(appended)
    )


def as_string(value: Column) -> Column:
    """Return a JSON string unchanged; null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integral_decimal(value: Column) -> Column:
    """Cast an integral JSON number in any notation (15, 15.0, 1.5e1) to decimal(38,0)."""
    schema = schema_of_variant(value)
    is_integral = schema.rlike(r"^(BIGINT|DECIMAL\(\d+,0\))") | (
        (schema == "DOUBLE") & (value.try_cast("double") % 1 == 0)
    )
    return when(is_integral, value.try_cast("decimal(38,0)"))


def as_integer(value: Column) -> Column:
    """Cast an integral number, a boolean or a digit string (ignoring surrounding whitespace) to bigint.

    "15.000" is rejected as ambiguous: it means fifteen thousand in these shops and fifteen elsewhere.
    """
    schema = schema_of_variant(value)
    digits = regexp_extract(
        value.cast("string"), rf"^{WHITE_SPACE}*([+-]?[0-9]+){WHITE_SPACE}*\z", 1
    )
    return (
        when(schema.isin("BIGINT", "BOOLEAN"), value.try_cast("bigint"))
        .when(schema == "STRING", digits.try_cast("bigint"))
        .otherwise(as_integral_decimal(value).try_cast("bigint"))
    )


def as_identifier(value: Column) -> Column:
    """Return a string unchanged or cast an integer to string, so that 7 and "7" are the same identifier."""
    return coalesce(as_string(value), as_integer(value).cast("string"))


def as_time(value: Column) -> Column:
    """Parse a timestamp from Unix seconds or an ISO 8601 string (local time if it has no offset)."""
    seconds = value.try_cast("decimal(18,6)")
    return when(
        json_type(value) == "number",
        when(seconds.between(*_UNIX_SECONDS_RANGE), timestamp_seconds(seconds)),
    ).otherwise(parse_iso_timestamp(as_string(value)))


def to_variant_schema(data_type: DataType) -> DataType:
    """Replace every scalar type in ``data_type`` with variant, preserving the nested structure."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, to_variant_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_variant_schema(data_type.elementType))
    return VariantType()


def strict_cast_sql(value: str, data_type: DataType) -> str:
    """Build SQL that casts ``value`` from ``to_variant_schema(data_type)`` to ``data_type``.

    A scalar of the wrong JSON type becomes null, at any depth, without affecting sibling values. Returns
    a SQL string because building a wide schema from Columns takes thousands of JVM calls.
    """
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f"'{field.name}', {strict_cast_sql(f'{value}.`{field.name}`', field.dataType)}"
            for field in data_type
        )
        return f"if({value} IS NULL, NULL, named_struct({fields}))"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, element -> {strict_cast_sql('element', data_type.elementType)})"
    if isinstance(data_type, VariantType):
        return f"if(is_variant_null({value}), NULL, {value})"
    return f"if({_TYPE_CHECK_SQL[data_type].format(value)}, try_cast({value} AS {data_type.simpleString()}), NULL)"
