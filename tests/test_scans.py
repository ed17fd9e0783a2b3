"""Tests for page states, scans and validation using hand-written responses."""

import json

import pytest
from pyspark.sql.functions import col, count, count_distinct, lit, parse_json

from gondola.operators.responses import GRAPHQL, REST, with_page_state
from gondola.operators.scans import (
    PAGES_PER_BLOCK,
    expand_pages,
    scan_products,
    compute_scan_progress,
    stage_products,
)
from gondola.operators.validation import (
    CATEGORY_FIELDS,
    validate_records,
    default_ingestion_time,
    filter_valid_batches,
    tag_retailer,
    explode_validation_errors,
)
from gondola.operators.work_lists import (
    with_key_count,
    deduplicate_keys,
    sample_keys,
    shuffle_keys,
    slice_keys,
)
from tests.support.rows import collect_sorted_tuples
from tests.support.tables import START_TIME, create_df, product, make_response

# The invalid response bodies are synthetic test data.
REST_BODIES_BY_STATE = {
    "ok": ["[1]", '{"items": [null]}', ' {"items": 1, "items": [{"a": 1, "a": 2}]}\n'],
    "empty": ["{}", "[]", '{"items": null}', '{"items": []}', '{"Items": [1]}'],
    "malformed": ["42", "null", '"[1]"', '{"items": {}}', '{"items": "[1]"}'],
    "failed": [
        None,
        "",
        " ",
        "404 Not Found",
        "[1] x",
        "[1],[2]",
        "[1]]",
        "{'items': [1]}",
        "[NaN]",
        "[1,",
    ],
}
GRAPHQL_BODIES_BY_STATE = {
    "ok": ['[{"data": {"getProductsByCategory": {"category": {"products": [1]}}}}, 5]'],
    "empty": [
        "[]",
        "[{}]",
        '[{"data": {"getProductsByCategory": {"category": {"products": null}}}}]',
    ],
    "malformed": [
        "{}",
        "[null]",
        "[[]]",
        '[{"data": null}]',
        '[{"data": {"getProductsByCategory": []}}]',
    ],
}


def make_page_response(category: str, page_no: int, size: int, **overrides) -> dict:
    return make_response(
        1,
        category,
        page_no,
        {"items": [product(str(n)) for n in range(size)]},
        **overrides,
    )


@pytest.mark.parametrize(
    ("source", "states"),
    [(REST, REST_BODIES_BY_STATE), (GRAPHQL, GRAPHQL_BODIES_BY_STATE)],
)
def test_classifies_page_states(spark, source, states):
    expected = {body: state for state, bodies in states.items() for body in bodies}
    responses = create_df(
        spark, source.table, [make_response(1, "a", 1, body) for body in expected]
    )
    assert (
        dict(collect_sorted_tuples(with_page_state(responses, source), "body", "state"))
        == expected
    )


def staged_scan(responses, source):
    return stage_products(
        responses,
        source,
        responses.select("run_id", "category_key").distinct(),
        lambda df: df,
    )


def test_scan_stops_only_at_empty_failed_or_missing_page(spark):
    rows = [
        make_page_response("short", n, size)
        for n, size in enumerate([24, 5, 24, 0, 24], 1)
    ]
    rows += [
        make_page_response("gap", 1, 2),
        make_page_response("gap", 3, 2),
        make_page_response("headless", 2, 2),
    ]
    rows += [
        make_page_response("spoilt", 1, 1),
        make_page_response("spoilt", 2, 1),
        make_page_response("spoilt", 2, 1, status=500),
        make_page_response("spoilt", 3, 1),
    ]
    rows += [
        make_page_response("mended", 1, 9, error="reset"),
        *[make_page_response("mended", 1, 3)] * 2,
    ]
    rows += [make_page_response("odd numbers", n, 1) for n in (-3, 0, 1, 2**31 - 1)]
    for scan in (scan_products, staged_scan):
        counts_df = (
            scan(create_df(spark, REST.table, rows), REST)
            .groupBy("category_key")
            .count()
        )
        assert dict(collect_sorted_tuples(counts_df)) == {
            "short": 53,
            "gap": 2,
            "spoilt": 1,
            "mended": 3,
            "odd numbers": 1,
        }


def test_records_are_serialized_as_lossless_single_line_json(spark):
    records = [{"z": "ñ\n🧉", "a": [1.5, None, 2**70]}, "{", None, 5]
    envelope = {"data": {"getProductsByCategory": {"category": {"products": records}}}}
    bodies = [json.dumps([envelope], indent=2), [envelope, {"data": 5}, 7]]
    responses = create_df(
        spark,
        GRAPHQL.table,
        [make_response(1, "a", n, body) for n, body in enumerate(bodies, 1)],
    )
    scanned_df = staged_scan(responses, GRAPHQL)
    json_lines = [
        line
        for *_, line in collect_sorted_tuples(scanned_df, "page_no", "pos", "item_json")
    ]
    assert [json.loads(line) for line in json_lines] == records * 2
    assert not any("\n" in line for line in json_lines)


@pytest.mark.parametrize("pages_per_block", [1, 3, PAGES_PER_BLOCK])
def test_scan_progress_is_independent_of_block_size(spark, pages_per_block):
    stop_cases = [
        (stop_page, state)
        for stop_page in range(1, 9)
        for state in ("missing", "empty")
    ]
    rows = [
        (
            stop_page,
            state,
            page_no,
            "ok" if page_no != stop_page else state,
            10 * (page_no != stop_page),
        )
        for stop_page, state in stop_cases
        for page_no in [*range(-1, 11), 2**31 - 1]
        if (page_no, state) != (stop_page, "missing")
    ]
    states_df = create_df(
        spark,
        "run_id long, category_key string, page_no int, state string, records int",
        rows,
    )
    expected = sorted(
        (stop_page, state, stop_page - 1, 10 * (stop_page - 1), state)
        for stop_page, state in stop_cases
    )
    assert (
        collect_sorted_tuples(compute_scan_progress(states_df, pages_per_block))
        == expected
    )


def test_expand_pages_spans_blocks_and_skips_null_or_non_positive_counts(spark):
    last_pages_df = create_df(
        spark, "last int", [(-1,), (0,), (None,), (1,), (PAGES_PER_BLOCK + 1,)]
    )
    page_counts_df = (
        expand_pages(last_pages_df, col("last"))
        .groupBy("last")
        .agg(count_distinct("page_no"), count("*"))
    )
    assert collect_sorted_tuples(page_counts_df) == [
        (1, 1, 1),
        (PAGES_PER_BLOCK + 1,) * 3,
    ]


@pytest.fixture
def checked(spark):
    common_fields = '"name": "Té", "slug": "te"'
    records = [
        (1, f'{{"id": 7, {common_fields}, "supermarket": 5}}'),
        (
            1,
            f'{{"id": 7, "reference": "x", {common_fields}, "ingestion_time": "2024-10-02T14:00:00"}}',
        ),
        (2, f'{{"id": 1, {common_fields}}}'),
        (2, f'{{"id": 1, "reference": null, {common_fields}, "ingestion_time": null}}'),
        (2, '{"id": 1, "name": 5, "ingestion_date": "2024-10-02"}'),
        (2, "[1]"),
    ]
    raw_df = create_df(
        spark,
        "batch int, pos int, json string",
        [(batch, pos, text) for pos, (batch, text) in enumerate(records)],
    )
    tagged_df = tag_retailer(raw_df.withColumn("item", parse_json("json")), lit("Shop"))
    return validate_records(
        default_ingestion_time(tagged_df, lit(START_TIME)), CATEGORY_FIELDS
    )


def test_invalid_record_rejects_only_its_own_batch(checked):
    valid_rows = collect_sorted_tuples(
        filter_valid_batches(checked, ["batch"]), "id", "supermarket", "ingestion_time"
    )
    assert valid_rows == [
        ("7", "Shop", START_TIME),
        ("x", "Shop", START_TIME.replace(day=2)),
    ]
    assert collect_sorted_tuples(
        filter_valid_batches(checked, ["batch"], mode="row"), "pos"
    ) == [(0,), (1,), (2,)]


def test_reports_all_validation_errors(checked):
    assert collect_sorted_tuples(explode_validation_errors(checked, ["pos"])) == [
        (3, "id", "invalid", "null"),
        (3, "ingestion_time", "invalid", "null"),
        (4, "ingestion_time", "missing", None),
        (4, "name", "invalid", "5"),
        (4, "slug", "missing", None),
        (5, "record", "invalid", "[1]"),
    ]


@pytest.fixture
def keys(spark):
    slugs = ["c", "a", None, "c", "b", "e", "d"]
    slugs_df = create_df(
        spark,
        "run_id int, pos int, slug string",
        [(1, pos, slug) for pos, slug in enumerate(slugs)],
    )
    return with_key_count(deduplicate_keys(slugs_df, "slug", "pos"))


@pytest.mark.parametrize(("start", "stop"), [(0, None), (1, -2), (-2, None), (15, -3)])
def test_slice_keys_uses_first_occurrence_order(keys, start, stop):
    expected = list(enumerate(["c", "a", None, "b", "e", "d"]))[start:stop]
    assert (
        collect_sorted_tuples(slice_keys(keys, start, stop), "seen_no", "slug")
        == expected
    )


def test_shuffle_and_sample_are_deterministic_per_seed(keys):
    def get_shuffled_slugs(df, seed):
        return [
            slug
            for _, slug in collect_sorted_tuples(
                shuffle_keys(df, "slug", seed), "visit_no", "slug"
            )
        ]

    shuffled_slugs = get_shuffled_slugs(keys, 1)
    assert (
        shuffled_slugs
        == get_shuffled_slugs(keys.repartition(5), 1)
        != get_shuffled_slugs(keys, 2)
    )
    assert {
        slug
        for (slug,) in collect_sorted_tuples(
            sample_keys(keys, "slug", 3, seed=1), "slug"
        )
    } == set(shuffled_slugs[:3])
    assert sample_keys(keys, "slug", 99).count() == 6
