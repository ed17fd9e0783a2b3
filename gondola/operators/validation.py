"""Tag raw JSON records and validate them against a record schema, using only Spark expressions.

Records are read from the variant column ``item``. A tag is a column with the same name as a schema field;
it overrides the record's value for that field.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    every,
    inline,
    isnull,
    lit,
    size,
    struct,
    to_json,
    when,
)

from gondola.functions.json_values import (
    as_identifier,
    as_integer,
    as_string,
    as_time,
    has_any_key,
)
from gondola.operators.batches import with_column_once
from gondola.workspace import broadcast_if_small


class Field(NamedTuple):
    """A required field. ``read`` returns null for an invalid value; the ``alias`` key takes precedence if present."""

    name: str
    read: Callable[[Column], Column]
    alias: str | None = None


# Record schemas.
CATEGORY_FIELDS = (
    Field("id", as_identifier, alias="reference"),
    Field("name", as_string),
    Field("slug", as_string),
    Field("supermarket", as_string),
    Field("ingestion_time", as_time),
)
PRODUCT_FIELDS = (
    Field("code", as_string),
    Field("name", as_string),
    Field("price", as_integer),
    Field("category", as_string),
    Field("supermarket", as_string),
    Field("ingestion_time", as_time),
)


def field_names(schema: Sequence[Field]) -> list[str]:
    """Return the column names of a validated table, in schema order."""
    return [field.name for field in schema]


def tag_retailer(items: DataFrame, retailer: Column) -> DataFrame:
    """Tag each record with the supermarket that it was fetched from."""
    return items.withColumn("supermarket", retailer)


def tag_category(items: DataFrame, run_start: Column) -> DataFrame:
    """Tag each product with the requested category and the start time of its run."""
    return items.withColumns(
        {"category": col("category_key"), "ingestion_time": run_start}
    )


def default_ingestion_time(items: DataFrame, batch_time: Column) -> DataFrame:
    """Set ``batch_time`` as the default for records with neither an ingestion_time nor an ingestion_date key.

    A record that has either key, even with a null value, gets no default and is validated as is.
    """
    has_time_key = has_any_key(col("item"), ["ingestion_time", "ingestion_date"])
    return items.withColumn("default_ingestion_time", when(~has_time_key, batch_time))


def _build_field_error(field: str, raw_value: Column) -> Column:
    return struct(
        lit(field).alias("field"),
        when(raw_value.isNull(), "missing").otherwise("invalid").alias("error_type"),
        to_json(raw_value).alias("input_json"),
    )


def validate_records(items: DataFrame, schema: Sequence[Field]) -> DataFrame:
    """Add a typed column for every non-tag field, and an ``errors`` array that is empty for valid records.

    Each error has a ``field``, an ``error_type`` (missing or invalid) and the ``input_json``. A
    ``default_<field>`` column, if present, is the fallback when the record provides no value.
    """
    fields = [field for field in schema if field.name not in items.columns]
    json_keys = {
        field.name: [key for key in (field.alias, field.name) if key]
        for field in fields
    }
    fields_ddl = ", ".join(
        f"`{key}` variant" for keys in json_keys.values() for key in keys
    )
    raw_values = {
        name: coalesce(*[col("_given")[key] for key in keys])
        for name, keys in json_keys.items()
    }
    defaults = {
        name: f"default_{name}"
        for name in json_keys
        if f"default_{name}" in items.columns
    }

    def parse_field(field: Field) -> Column:
        value = field.read(raw_values[field.name])
        return (
            coalesce(value, defaults[field.name]) if field.name in defaults else value
        ).alias(field.name)

    parsed_df = with_column_once(
        items, "_given", col("item").try_cast(f"struct<{fields_ddl}>")
    )
    typed_df = parsed_df.select("*", inline(array(struct(*map(parse_field, fields)))))
    field_errors = array(
        *[
            when(isnull(name), _build_field_error(name, raw_values[name]))
            for name in json_keys
        ]
    )
    errors = (
        when(isnull("_given"), array(_build_field_error("record", col("item"))))
        .when(
            reduce(or_, map(isnull, json_keys), lit(False)), array_compact(field_errors)
        )
        .otherwise(array())
    )
    return typed_df.withColumn("errors", errors).drop("_given", *defaults.values())


def is_valid() -> Column:
    """Return whether a validated record has no errors."""
    return size("errors") == 0


def raw_json_if_invalid() -> Column:
    """Return a ``raw_json`` column holding the full record if it has errors, so that it can be repaired."""
    return when(~is_valid(), to_json("item")).alias("raw_json")


def filter_valid_batches(
    validated_df: DataFrame,
    batch_key: Sequence[str],
    mode: Literal["batch", "row"] = "batch",
) -> DataFrame:
    """Return the valid records. In batch mode, one invalid record rejects its whole batch but no other.

    Batch mode finds the invalid batches eagerly and so reads ``validated_df`` twice; materialize it first
    if it is expensive to compute.
    """
    if mode not in ("batch", "row"):
        raise ValueError(f"Unknown mode: {mode!r}")
    if mode == "row":
        return validated_df.filter(is_valid()).drop("errors")
    invalid_batches = broadcast_if_small(
        validated_df.filter(~is_valid()).select(*batch_key).distinct()
    )
    return validated_df.drop("errors").join(
        invalid_batches, list(batch_key), "left_anti"
    )


def filter_valid_documents(
    validated_df: DataFrame, document_key: Sequence[str]
) -> DataFrame:
    """Filter like ``filter_valid_batches`` in a single pass, for small batches of one response or file each."""
    all_valid = every(is_valid()).over(Window.partitionBy(*document_key))
    return (
        validated_df.withColumn("_is_flawless", all_valid)
        .filter("_is_flawless")
        .drop("_is_flawless", "errors")
    )


def explode_validation_errors(
    validated_df: DataFrame, record_key: Sequence[str]
) -> DataFrame:
    """Return one row per record and failing field."""
    return validated_df.select(*record_key, inline("errors"))
