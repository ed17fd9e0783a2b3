"""Convert raw JSON records to tables using a declared or inferred schema, and flatten category trees."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    every,
    expr,
    flatten,
    inline,
    is_variant_null,
    lit,
    map_entries,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from gondola.functions.binding import let
from gondola.functions.json_values import (
    as_string,
    as_integral_decimal,
    json_type,
    members,
    to_variant_schema,
    strict_cast_sql,
)
from gondola.operators.batches import with_column_once

_SCALAR_TYPES = {("boolean",): BooleanType(), ("string",): StringType()}


def records_to_table(
    items: DataFrame, schema: StructType, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` plus one column per ``schema`` field, extracted from each ``item``.

    Values that are missing, null or of the wrong JSON type become null, at any nesting depth.
    """
    parsed_df = with_column_once(
        items, "_record", col("item").try_cast(to_variant_schema(schema))
    )
    field_exprs = [
        f"{strict_cast_sql(f'_record.`{field.name}`', field.dataType)} AS `{field.name}`"
        for field in schema
    ]
    return parsed_df.selectExpr(*keep_cols, *field_exprs)


def count_fields(items: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each group's object records by top-level ``field`` and ``json_type``.

    The row with a null field holds the group's total number of object records. For numbers, ``fits_bigint``
    and ``fits_double`` indicate whether that type can store every value without losing integer precision.
    """
    entries = array_append(map_entries(members(col("item"))), lit(None))
    values = items.select(*by, inline(entries).alias("field", "value"))
    typed_df = with_column_once(values, "json_type", json_type(col("value")))
    number_type = when(col("json_type") == "number", schema_of_variant("value"))
    fits_double = when(
        number_type != "DOUBLE", F.abs(col("value").try_cast("double")) < 2**53
    ).otherwise(True)
    return typed_df.groupBy(*by, "field", "json_type").agg(
        count("*").alias("count"),
        every(number_type == "BIGINT").alias("fits_bigint"),
        every(fits_double).alias("fits_double"),
    )


def _sanitize_column_names(
    keys: Iterable[str], reserved_names: Iterable[str]
) -> dict[str, str]:
    """Map each key to a unique column name. JSON keys can be any text, and Spark names are case-insensitive."""
    used_names = {name.lower() for name in reserved_names}
    names = {}
    for key in keys:
        name = re.sub(r"\W", "_", key) or "_"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names[key] = name
    return names


def _infer_column_type(
    json_types: list[str], fits_bigint: bool | None, fits_double: bool
) -> DataType:
    if json_types == ["number"] and (fits_bigint or fits_double):
        return LongType() if fits_bigint else DoubleType()
    return _SCALAR_TYPES.get(tuple(json_types), VariantType())


def infer_table(
    items: DataFrame, field_counts: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Convert object records to a table with one column per key in ``field_counts`` (see ``count_fields``).

    Each key gets the scalar type that stores all its values losslessly, falling back to variant.
    """
    field_stats = (
        field_counts.filter("field IS NOT NULL")
        .groupBy("field")
        .agg(
            expr("collect_set(nullif(json_type, 'null'))"),
            every("fits_bigint"),
            every("fits_double"),
        )
        .orderBy(F.sum("count").desc(), "field")
        .collect()
    )
    types = {field: _infer_column_type(*stats) for field, *stats in field_stats}
    names = _sanitize_column_names(types, keep_cols)
    source_schema, target_schema = (
        StructType(
            [
                StructField(name, dtype)
                for name, dtype in zip(field_names, types.values(), strict=True)
            ]
        )
        for field_names in (names.keys(), names.values())
    )

    def build_column(key: str) -> Column:
        value = col("_record")[names[key]]
        if types[key] == VariantType():
            value = when(~is_variant_null(value), value)
        return value.alias(names[key], metadata={"json_key": key})

    parsed_df = with_column_once(
        items, "_record", col("item").try_cast(source_schema).cast(target_schema)
    )
    return parsed_df.filter("_record IS NOT NULL").select(
        *keep_cols, *map(build_column, types)
    )


def flatten_category_tree(
    roots: DataFrame, keep_cols: Sequence[str], max_depth: int = 4
) -> DataFrame:
    """Flatten trees, given as (pos, item) root rows, into one row per node down to ``max_depth``.

    A node's children are the objects in its ``subCategories``. Each tree is flattened within its own row,
    so no shuffle is needed.
    """
    tree_schema = "struct<reference variant, name variant>"
    for _ in range(max_depth - 1):
        tree_schema = f"struct<reference variant, name variant, subCategories array<{tree_schema}>>"

    def build_node_struct(
        node: Column, position: Column, parent: Column, depth: int
    ) -> Column:
        key = node["reference"]
        name = as_string(node["name"])
        return struct(
            concat_ws(".", parent["node_path"], position.cast("string")).alias(
                "node_path"
            ),
            lit(depth).alias("depth"),
            coalesce(as_string(key), as_integral_decimal(key).cast("string")).alias(
                "reference"
            ),
            name.alias("name"),
            parent["reference"].alias("parent_reference"),
            concat_ws(" > ", parent["names_path"], coalesce(name, lit(""))).alias(
                "names_path"
            ),
        )

    def flatten_subtree(
        node: Column, position: Column, parent: Column, depth: int
    ) -> Column:
        def with_descendants(current: Column) -> Column:
            def build_row(descendant_count: Column) -> Column:
                return array(
                    current.withField("descendants", descendant_count.cast("bigint"))
                )

            if depth == max_depth:
                return build_row(lit(0))
            subtrees = transform(
                node["subCategories"],
                lambda child, i: flatten_subtree(child, i, current, depth + 1),
            )
            descendants = coalesce(flatten(array_compact(subtrees)), array())
            return let(descendants, lambda nodes: concat(build_row(size(nodes)), nodes))

        return when(
            node.isNotNull(),
            let(build_node_struct(node, position, parent, depth), with_descendants),
        )

    null_parent = lit(None).cast(
        "struct<node_path string, reference string, names_path string>"
    )
    trees = with_column_once(roots, "_tree", col("item").try_cast(tree_schema))
    return trees.select(
        *keep_cols, inline(flatten_subtree(col("_tree"), col("pos"), null_parent, 1))
    )
