"""Tests that jobs produce the same tables after interruptions, late-arriving data and reruns."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gondola import streaming
from gondola.operators.responses import REST
from gondola.plans import stores
from gondola.plans.crawl.pagination import paginate
from gondola.plans.ingest.restart import IncrementalProductLoader
from gondola.plans.stores import sql as stores_sql
from gondola.plans.stores.history import PriceHistory
from gondola.plans.stores.merges import merge_categories, merge_responses
from gondola.sources.versioned_table import VersionedTable
from gondola.streaming import sql as streaming_sql
from tests.support import brute_force
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
)
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    START_TIME,
    append_rows,
    make_category_list_response,
    create_df,
    listing,
    product,
    make_response,
    make_run,
)


@pytest.fixture
def large_files(monkeypatch):
    """Disable small-file compaction by treating every write as large."""
    monkeypatch.setattr(VersionedTable, "small_write_bytes", 0)


def highest(rows):
    return rows.groupBy("shop", "code").agg(F.max("price").alias("price"))


def create_prices_df(spark, *rows):
    return create_df(spark, "shop string, code string, price int", list(rows))


def test_interrupted_upsert_preserves_previous_version(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).upsert(
        create_prices_df(spark, ("a", "x", 1)), ["shop", "code"], highest
    )
    updates_df = create_prices_df(spark, ("a", "x", 2), ("a", "y", 3))
    with stopped_at_commit(1):
        VersionedTable(spark, str(tmp_path)).upsert(
            updates_df, ["shop", "code"], highest
        )
    table = VersionedTable(spark, str(tmp_path))
    previous_df = table.read()
    table.upsert(updates_df, ["shop", "code"], highest)
    assert collect_sorted_tuples(previous_df) == [("a", "x", 1)]
    assert collect_sorted_tuples(table.read()) == [("a", "x", 2), ("a", "y", 3)]


@pytest.mark.usefixtures("large_files")
def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["shop"])
    table.upsert(
        create_prices_df(spark, ("a", "x", 1), ("b", "x", 1)), ["shop", "code"], highest
    )
    files_before = set(table.read().inputFiles())
    table.upsert(create_prices_df(spark, ("a", "x", 2)), ["shop", "code"], highest)
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert "/shop=b/" in unchanged_file
    table.replace(
        create_df(spark, "shop string", [("b",)]),
        create_prices_df(spark, ("ñ %41/c", "x", 3)),
    )
    table.upsert(
        create_prices_df(spark, ("ñ %41/c", "x", 4)), ["shop", "code"], highest
    )
    assert collect_sorted_tuples(table.read()) == [("a", "x", 2), ("ñ %41/c", "x", 4)]


def test_narrow_key_range_upsert_on_skewed_table_rewrites_few_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(VersionedTable, "rows_per_file", 2_000)
    prices_df = spark.range(40_000).selectExpr(
        "'hot' AS shop", "format_string('%05d', id) AS code", "1 AS price"
    )
    table = VersionedTable(spark, str(tmp_path))
    table.upsert(prices_df, ["shop", "code"], highest)
    files_before = set(table.read().inputFiles())
    updates_df = prices_df.filter("code BETWEEN '20000' AND '20199'").withColumn(
        "price", lit(2)
    )
    table.upsert(updates_df, ["shop", "code"], highest)
    assert (
        len(files_before) >= 20
        and len(files_before - set(table.read().inputFiles())) <= 3
    )
    assert collect_sorted_tuples(table.read().groupBy("price").count()) == [
        (1, 39_800),
        (2, 200),
    ]


def test_merge_compacts_accumulated_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(VersionedTable, "max_small_files", 2)
    table = VersionedTable(spark, str(tmp_path))
    for code in "xyz":
        table.append(create_prices_df(spark, ("a", code, 1)))
    table.replace(create_df(spark, "code string", [("y",)]), create_prices_df(spark))
    assert len(table.read().inputFiles()) == 1
    assert collect_sorted_tuples(table.read(), "code") == [("x",), ("z",)]


def test_concurrent_writers_cannot_commit_same_version(spark, tmp_path):
    def combine_with_concurrent_commit(rows):
        VersionedTable(spark, str(tmp_path)).append(
            create_prices_df(spark, ("other", "x", 1))
        )
        return rows

    with pytest.raises(FileExistsError):
        VersionedTable(spark, str(tmp_path)).upsert(
            create_prices_df(spark), ["shop"], combine_with_concurrent_commit
        )
    assert collect_sorted_tuples(VersionedTable(spark, str(tmp_path)).read()) == [
        ("other", "x", 1)
    ]


@pytest.mark.usefixtures("large_files")
def test_only_newer_attempt_replaces_stored_response(spark, tmp_path):
    older = make_response(1, "te", 1, "older")
    stored = make_response(1, "te", 1, " ñ\r\n")

    def merge_attempt(attempt: dict) -> list[tuple]:
        batch_df = create_df(spark, REST.table, [attempt]).withColumn(
            "source", lit("rest")
        )
        return collect_sorted_tuples(
            merge_responses(spark, str(tmp_path), batch_df), "retailer", "body"
        )

    assert merge_attempt(stored) == merge_attempt(older) == [("Shop", " ñ\r\n")]
    assert merge_attempt(
        make_response(1, "te", 1, None, retailer="Renamed", status=500)
    ) == [("Renamed", None)]


def test_late_batches_split_and_merge_price_periods(spark, tmp_path):
    history = PriceHistory(spark, str(tmp_path))

    def merge_batch(*prices_by_day: tuple[int, int]) -> list[tuple]:
        history.merge(
            create_df(
                spark,
                "price_listings",
                [listing("a", price, day) for day, price in prices_by_day],
            )
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                history.read(), "valid_from", "price", "observations"
            )
        ]

    assert merge_batch((1, 100), (3, 100)) == [(100, 2)]
    assert merge_batch((2, 120)) == [(100, 1), (120, 1), (100, 1)]
    assert merge_batch((2, 100)) == merge_batch((2, 120)) == [(100, 3)]
    assert (
        merge_batch((4, 100), (5, 90))
        == merge_batch((4, 100), (5, 90))
        == [(100, 4), (90, 1)]
    )


def test_in_order_load_does_not_rewrite_closed_periods(spark, tmp_path):
    history = PriceHistory(spark, str(tmp_path))
    history.merge(
        create_df(
            spark,
            "price_listings",
            [listing(code, 100 + day, day) for code in "ab" for day in range(4)],
        )
    )
    closed_files = {
        file for file in history.read().inputFiles() if "/closed_in=open/" not in file
    }
    _, revised_df = history.merge(
        create_df(spark, "price_listings", [listing("a", 103, 5), listing("b", 90, 5)])
    )
    assert closed_files and closed_files < set(history.read().inputFiles())
    assert collect_sorted_tuples(revised_df, "code", "price", "observations") == [
        ("a", 103, 2),
        ("b", 90, 1),
        ("b", 103, 1),
    ]
    assert history.read().count() == 9


def test_earlier_loads_are_scanned_only_for_supermarkets_with_late_data(
    spark, tmp_path, monkeypatch
):
    history = PriceHistory(spark, str(tmp_path))
    scanned_rows = []
    original_join_products = stores.history._join_products

    def spy_join_products(rows, others, condition, how):
        if how == "left_semi":
            scanned_rows.extend(collect_sorted_tuples(rows, "supermarket", "price"))
        return original_join_products(rows, others, condition, how)

    monkeypatch.setattr(stores.history, "_join_products", spy_join_products)
    history.merge(
        create_df(
            spark,
            "price_listings",
            [listing("a", 10, 5, "late"), listing("a", 20, 5, "timely")],
        )
    )
    history.merge(
        create_df(
            spark,
            "price_listings",
            [listing("a", 11, 2, "late"), listing("a", 20, 9, "timely")],
        )
    )
    assert scanned_rows == [("late", 10)]
    periods = collect_sorted_tuples(
        history.read(), "supermarket", "price", "observations", "is_current"
    )
    assert periods == [
        ("late", 10, 1, True),
        ("late", 11, 1, False),
        ("timely", 20, 2, True),
    ]


def test_late_load_interrupted_after_log_commit_completes_on_retry(spark, tmp_path):
    def merge_batch(*listing_args: tuple[str, int, int]) -> list[tuple]:
        history = PriceHistory(spark, str(tmp_path))
        history.merge(
            create_df(
                spark, "price_listings", [listing(*args) for args in listing_args]
            )
        )
        periods = collect_sorted_tuples(
            history.read(), "code", "valid_from", "price", "observations"
        )
        return [(code, price, observations) for code, _, price, observations in periods]

    initial_periods = merge_batch(
        ("a", 100, 1),
        ("a", 100, 9),
        ("a", 80, 70),
        ("a", 90, 140),
        ("b", 5, 1),
        ("c", 7, 9),
    )
    assert merge_batch() == initial_periods
    late_batch = [("a", 120, 5), ("c", 7, 1), ("d", 3, 5)]
    with stopped_at_commit(2):
        merge_batch(*late_batch)
    split_periods = [("a", price, 1) for price in (100, 120, 100, 80, 90)]
    assert merge_batch(*late_batch) == [
        *split_periods,
        ("b", 5, 1),
        ("c", 7, 2),
        ("d", 3, 1),
    ]


def test_category_load_interrupted_after_log_commit_completes_on_next_load(
    spark, tmp_path
):
    def merge_runs(*run_ids: int) -> list[tuple]:
        rows = [
            ("shop", "7", f"name {run_id}", "te", run_id, START_TIME, 0)
            for run_id in run_ids
        ]
        schema = "supermarket string, id string, name string, slug string, run_id long, started_at timestamp, pos int"
        return collect_sorted_tuples(
            merge_categories(
                spark, str(tmp_path), create_df(spark, schema, rows), "rest"
            ),
            "name",
            "runs",
        )

    with stopped_at_commit(2):
        merge_runs(3, 1)
    assert merge_runs(1, 2, 2) == [("name 3", 3)]


def test_loader_reprocesses_partial_runs_and_skips_completed_runs(spark, tmp_path):
    bodies = {
        1: [product("a"), product("a")],
        2: [product("b")],
        3: [product("c", None)],
        4: [],
    }
    rows = [
        row
        for n, body in bodies.items()
        for row in (
            make_category_list_response(n, "te"),
            make_response(n, "te", 1, body),
        )
    ]
    responses_df = create_df(spark, REST.table, rows)
    runs_df = create_df(spark, "crawl_runs", [make_run(n) for n in range(1, 6)])
    loader = IncrementalProductLoader(spark, str(tmp_path))
    loader.start(responses_df, runs_df.filter("run_id = 1"))
    with stopped_at_commit(2):
        loader.start(responses_df, runs_df)
    loader.start(responses_df, runs_df)
    files_before = loader.products.read().inputFiles()
    loader.start(responses_df, runs_df)
    assert loader.products.read().inputFiles() == files_before
    assert collect_sorted_tuples(loader.report()) == [
        (1, "loaded", 2, 2, 1),
        (2, "loaded", 1, 1, 1),
        (3, "rejected", 1, 0, 0),
        (4, "empty", 0, 0, 0),
    ]


def test_pagination_resumes_after_last_stored_page(spark, tmp_path):
    requested_pages = []

    def fake_fetch(requests_df):
        requested_pages.extend(
            collect_sorted_tuples(requests_df, "category_key", "page_no")
        )
        body_expr = "if(page_no <= length(category_key), '[1]', '[]') AS body"
        return requests_df.selectExpr(
            "*", "200 AS status", body_expr, "CAST(NULL AS string) AS error"
        )

    categories_df = create_df(
        spark, "run_id long, category_key string", [(1, "a"), (1, "bb")]
    )
    with stopped_at_commit(3):
        paginate(categories_df, REST, fake_fetch, VersionedTable(spark, str(tmp_path)))
    requested_pages.clear()
    assert (
        paginate(
            categories_df, REST, fake_fetch, VersionedTable(spark, str(tmp_path))
        ).count()
        == 5
    )
    assert requested_pages == [("bb", 3)]


@pytest.mark.parametrize(
    "job",
    ["response_store_compaction", "current_prices_upsert", "category_dimension_merge"],
)
def test_merge_jobs_are_idempotent(spark, data_dirs, tmp_path, job):
    for _ in range(2):
        stored_df = getattr(stores, job)(spark, data_dirs["awkward"], str(tmp_path))
    assert_same_rows(
        collect_rows(stored_df),
        run_sql(data_dirs["awkward"], getattr(stores_sql, job.upper())),
    )


@pytest.mark.parametrize(
    ("job", "commit", "after"),
    [
        ("stream_rest_products", 3, False),
        ("stream_html_cards", 1, False),
        ("stream_fetch_error_windows", 1, False),
        ("stream_fetch_error_windows", 1, True),
        ("stream_scan_progress", 2, False),
        ("stream_request_timeouts", 2, False),
        ("stream_latest_prices", 1, False),
        ("stream_price_alerts", 2, False),
        ("stream_price_alerts", 3, False),
    ],
)
@pytest.mark.usefixtures("large_files")
def test_stream_handles_late_data_and_mid_batch_failure(
    spark, tmp_path, job, commit, after
):
    tables = generate_edge_case_tables(seed=2)
    data_dir = str(tmp_path / "in")

    def run_stream():
        return getattr(streaming, job)(spark, data_dir, str(tmp_path / "out"))

    append_rows(tmp_path / "in", crawl_runs=tables.pop("crawl_runs"))
    append_rows(tmp_path / "in", **{name: rows[::2] for name, rows in tables.items()})
    run_stream()
    append_rows(tmp_path / "in", **{name: rows[1::2] for name, rows in tables.items()})
    with stopped_at_commit(commit, after):
        run_stream()
    reference_sql = getattr(streaming_sql, job.upper(), None)
    expected = (
        run_sql(data_dir, reference_sql)
        if reference_sql
        else getattr(brute_force, job)(data_dir)
    )
    assert_same_rows(collect_rows(run_stream()), expected)


@pytest.mark.parametrize("first_start_is_stopped", [False, True])
def test_early_page_is_loaded_once_its_run_arrives(
    spark, tmp_path, first_start_is_stopped
):
    early_response = make_response(2, "te", 1, [product("early"), product("bad", None)])
    data_dir = append_rows(
        tmp_path,
        crawl_runs=[make_run(1)],
        rest_responses=[early_response, make_response(1, "te", 1, [product("a")])],
    )

    def run_stream():
        return streaming.stream_rest_products(spark, data_dir, data_dir)

    if first_start_is_stopped:
        with stopped_at_commit(3):
            run_stream()
    else:
        assert collect_sorted_tuples(run_stream(), "code") == [("a",)]
    append_rows(tmp_path, crawl_runs=[make_run(2)])
    with stopped_at_commit(2):
        run_stream()
    append_rows(tmp_path, rest_responses=[early_response])
    assert_same_rows(
        collect_rows(run_stream()),
        run_sql(data_dir, streaming_sql.STREAM_REST_PRODUCTS),
    )
    assert collect_sorted_tuples(run_stream(), "code") == [("a",), ("early",)]
    quarantine_df = VersionedTable(
        spark, f"{data_dir}/streams/rest_products/quarantine"
    ).read()
    assert [
        json.loads(raw_json)
        for (raw_json,) in collect_sorted_tuples(quarantine_df, "raw_json")
    ] == [product("bad", None)]


def test_snapshot_stream_processes_each_file_exactly_once(spark, tmp_path):
    snapshot_dir = tmp_path / "tree"

    def write_snapshot(retailer: str, content: str) -> None:
        (snapshot_dir / retailer).mkdir(parents=True, exist_ok=True)
        (
            snapshot_dir / retailer / f"{retailer}_products_2024-07-01_10-00-00.json"
        ).write_text(content)

    def run_stream():
        return streaming.stream_snapshot_files(spark, str(snapshot_dir), str(tmp_path))

    write_snapshot("a", json.dumps([product("first", category="te")]))
    write_snapshot("b", "")
    run_stream()
    write_snapshot("a", json.dumps([product("changed", category="te")]))
    write_snapshot("c", json.dumps([product("second", category="te")]))
    write_snapshot("d", json.dumps([product("third", category="te"), 5]))
    with stopped_at_commit(2):
        run_stream()
    assert collect_sorted_tuples(
        run_stream(), "retailer", "outcome", "records", "invalid_records"
    ) == [
        ("a", "loaded", 1, 0),
        ("b", "unreadable", 0, 0),
        ("c", "loaded", 1, 0),
        ("d", "rejected", 2, 1),
    ]
    stored_df = VersionedTable(
        spark, f"{tmp_path}/streams/snapshot_files/products"
    ).read()
    assert collect_sorted_tuples(stored_df, "code") == [("first",), ("second",)]


def test_snapshot_stream_checkpoint_does_not_grow_with_file_count(spark, tmp_path):
    snapshot_dir = tmp_path / "tree"
    parallelism = spark.sparkContext.defaultParallelism
    snapshot_dir.mkdir()
    for shop in range(5 * parallelism):
        (snapshot_dir / f"{shop}_products_2024-07-01_10-00-00.json").write_text("[]")
    for _ in range(2):
        outcomes_df = streaming.stream_snapshot_files(
            spark, str(snapshot_dir), str(tmp_path)
        )
    assert collect_sorted_tuples(outcomes_df, "outcome") == [("empty",)] * (
        5 * parallelism
    )
    [source_log] = tmp_path.glob("streams/snapshot_files/checkpoint/sources/0/[0-9]*")
    assert source_log.read_text().count('"path"') <= parallelism
