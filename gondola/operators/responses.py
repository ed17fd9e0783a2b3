"""Deduplicate logged fetch attempts into pages, classify each page's state and extract its records."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    expr,
    from_json,
    get,
    get_json_object,
    isnull,
    lit,
    md5,
    posexplode,
    raise_error,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from gondola.functions.json_values import json_type
from gondola.operators.batches import with_column_once
from gondola.operators.ranking import first_per_key

SCAN_KEY = ["run_id", "category_key"]
PRODUCT_PAGE_KEY = [*SCAN_KEY, "page_no"]
PAGE_KEY = ["run_id", "entity", "category_key", "page_no"]

# Randomized so that it cannot collide with the content of a response body.
_END_SENTINEL = uuid.uuid4().hex
_NOT_UTF8_MESSAGE = "This JVM's default charset is not UTF-8. Start it with LC_ALL=C.UTF-8 or -Dfile.encoding=UTF-8."
_FIRST_ELEMENT_PATH = "[0]"
_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


@dataclass(frozen=True)
class JsonSource:
    """Location of the records in the JSON responses of a storefront type.

    Paths are sequences of segments, ``.key`` or ``[0]``, from the body's root to the record list. With
    ``bare_list`` the body may also be the list itself. ``work_key`` is the category field used to request
    products, and ``code_alias`` is the storefront's own key for the product code.
    """

    name: str
    category_path: tuple[str, ...]
    product_path: tuple[str, ...]
    bare_list: bool
    work_key: str
    code_alias: str | None = None

    @property
    def table(self) -> str:
        return f"{self.name}_responses"


REST = JsonSource("rest", (".items",), (".items",), bare_list=True, work_key="slug")
GRAPHQL = JsonSource(
    "graphql",
    category_path=("[0]", ".data", ".getCategory"),
    product_path=("[0]", ".data", ".getProductsByCategory", ".category", ".products"),
    bare_list=False,
    work_key="id",
    code_alias="sku",
)
JSON_SOURCES = (REST, GRAPHQL)


def is_error() -> Column:
    """Return whether a response has a transport error or an HTTP error status."""
    return expr("error IS NOT NULL OR status IS NULL OR status >= 400")


def usable_body() -> Column:
    """Return the response body, or null for an error response."""
    return when(~is_error(), col("body"))


def get_latest_responses(
    responses: DataFrame, key: Sequence[str] = tuple(PAGE_KEY)
) -> DataFrame:
    """Return the latest attempt for each key, even if it failed. Also removes duplicate deliveries."""
    return first_per_key(responses, key, [desc("fetched_at"), desc("response_id")])


def get_latest_category_pages(responses: DataFrame) -> DataFrame:
    """Return each run's latest category list or home page."""
    return get_latest_responses(responses.filter("entity = 'categories'"), ["run_id"])


def get_latest_product_pages(responses: DataFrame) -> DataFrame:
    """Return the latest response for each product page."""
    return get_latest_responses(
        responses.filter("entity = 'products'"), PRODUCT_PAGE_KEY
    )


def with_parsed_document(df: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into a ``document`` column for use with ``extract_path``. Invalid JSON yields null.

    Spark stops parsing after the first value and would read "404 Not Found" as a number. The text is
    therefore wrapped in an array whose second element is a sentinel that the parser must reach. The sentinel
    ends in a non-ASCII character to also detect a JVM that would silently corrupt such characters in variants.

    An object with duplicate keys is still valid JSON, and the last value is used. Spark only allows this
    through a session config, which is enabled here unless it has already been set.
    """
    if df.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_SETTING, None) is None:
        df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")
    wrapped_json = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}ñ"]')))
    sentinel = try_variant_get("document", "$[1]", "string")
    is_complete = sentinel == f"{_END_SENTINEL}ñ"
    is_misencoded = sentinel.startswith(_END_SENTINEL)
    validated_json = when(is_complete, col("document")).when(
        is_misencoded, raise_error(_NOT_UTF8_MESSAGE)
    )
    return with_column_once(df, "document", wrapped_json).withColumn(
        "document", validated_json
    )


def extract_path(path: str, data_type: str = "variant") -> Column:
    """Extract the value at a path such as ``[0].data`` from ``document``, or null if any segment is missing."""
    return try_variant_get("document", f"$[0]{path}", data_type)


def _candidate_list_paths(path: Sequence[str], bare_list: bool) -> list[str]:
    """Return the record list paths to try, ordered to avoid key lookups on a bare list because misses are slow."""
    nested_path = "".join(path)
    if not bare_list:
        return [nested_path]
    return ["", nested_path] if nested_path.startswith(".") else [nested_path, ""]


def record_list(path: Sequence[str], bare_list: bool) -> Column:
    """Return the array of records in ``document``, or null if there is no array at the expected path."""
    return coalesce(
        *[
            extract_path(p, "array<variant>")
            for p in _candidate_list_paths(path, bare_list)
        ]
    )


def record_count(path: Sequence[str], bare_list: bool) -> Column:
    """Return the length of ``record_list`` without copying the records."""
    candidate_paths = _candidate_list_paths(path, bare_list)
    return array_size(
        coalesce(*[extract_path(p, "array<struct<>>") for p in candidate_paths])
    )


def records_digest(source: JsonSource) -> Column:
    """Return the MD5 hash of the product list in ``body``, ignoring the response envelope."""
    return md5(
        coalesce(
            *[
                get_json_object("body", f"${path}")
                for path in ("".join(source.product_path), "")
            ]
        )
    )


def explode_items(
    documents: DataFrame, path: Sequence[str], bare_list: bool
) -> DataFrame:
    """Explode each ``document`` into one row per record, with a 0-based ``pos`` and a variant ``item``."""
    items = posexplode(record_list(path, bare_list)).alias("pos", "item")
    return documents.select("*", items).drop("document")


def _record_json_strings(path: Sequence[str]) -> Column:
    """Return the elements of the array at ``path`` in ``body`` as strings, or null on a schema mismatch."""
    schema = "array<string>"
    for segment in reversed(path):
        schema = (
            f"array<{schema}>"
            if segment == _FIRST_ELEMENT_PATH
            else f"struct<{segment[1:]} {schema}>"
        )
    value = from_json("body", schema)
    for segment in path:
        value = get(value, 0) if segment == _FIRST_ELEMENT_PATH else value[segment[1:]]
    return value


def explode_items_with_json(
    documents: DataFrame, path: Sequence[str], bare_list: bool
) -> DataFrame:
    """Explode records like ``explode_items``, adding each record's text as ``item_json``. Requires ``body``.

    Extracting objects directly from the body preserves their key order and is several times faster than
    serializing variants back to JSON, which is only used as a fallback.
    """
    json_strings = _record_json_strings(path)
    if bare_list:
        json_strings = when(
            col("body").rlike(r"^\s*\["), _record_json_strings([])
        ).otherwise(json_strings)
    records = arrays_zip(
        record_list(path, bare_list).alias("item"),
        coalesce(json_strings, array()).alias("text"),
    )
    item = col("_record.item")
    item_json = coalesce(
        when(json_type(item) == "object", col("_record.text")), to_json(item)
    )
    return (
        documents.select("*", posexplode(records).alias("pos", "_record"))
        .withColumns({"item": item, "item_json": item_json})
        .drop("document", "_record")
    )


def _is_list_absent(path: Sequence[str]) -> Column:
    """Return whether a document without a record list otherwise has the expected structure."""
    prefixes = accumulate(path, initial="")
    expected_types = [
        "array" if segment == _FIRST_ELEMENT_PATH else "object" for segment in path
    ] + ["null"]
    checks = [
        json_type(extract_path(p)) == expected
        for p, expected in zip(prefixes, expected_types, strict=True)
    ]
    return coalesce(*reversed(checks))


def with_page_state(responses: DataFrame, source: JsonSource) -> DataFrame:
    """Add ``document``, ``records`` and ``state`` to each response.

    The state is ``ok`` if there are records, ``empty`` if the list is empty, null or missing, ``failed`` for
    an error or a non-JSON body, and ``malformed`` for JSON with an unexpected structure.
    """

    def dispatch_by_entity(build_expr: Callable[[Sequence[str]], Column]) -> Column:
        if source.category_path == source.product_path:
            return build_expr(source.product_path)
        is_category_list = col("entity") == "categories"
        return when(is_category_list, build_expr(source.category_path)).otherwise(
            build_expr(source.product_path)
        )

    parsed_df = with_column_once(
        with_parsed_document(responses, usable_body()),
        "records",
        dispatch_by_entity(lambda path: record_count(path, source.bare_list)),
    )
    state = (
        when(col("records") > 0, "ok")
        .when(isnull("document"), "failed")
        .when((col("records") == 0) | dispatch_by_entity(_is_list_absent), "empty")
        .otherwise("malformed")
    )
    return parsed_df.withColumns(
        {"state": state, "records": coalesce("records", lit(0))}
    )


def get_latest_page_states(
    responses: DataFrame, source: JsonSource, **summaries: Column
) -> DataFrame:
    """Return the state, record count and ``summaries`` of each page's latest response, without shuffling bodies."""
    states = with_page_state(responses, source).withColumns(summaries)
    return get_latest_responses(
        states.select(
            *PAGE_KEY, "response_id", "fetched_at", "state", "records", *summaries
        )
    )


def get_product_page_states(
    responses: DataFrame, source: JsonSource, **summaries: Column
) -> DataFrame:
    """Apply ``get_latest_page_states`` to product pages only."""
    return get_latest_page_states(
        responses.filter("entity = 'products'"), source, **summaries
    )
