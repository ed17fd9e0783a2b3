"""Tests for JSON array snapshots of any size. All corrupt files used here are synthetic."""

import io
import json
import tracemalloc
from datetime import date
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from gondola import streaming
from gondola.plans import archive
from gondola.plans.archive.replay import validate_snapshots
from gondola.sources import json_arrays
from gondola.sources.sinks import latest_version_path
from gondola.sources.snapshots import parse_snapshot_records
from gondola.sources.versioned_table import VersionedTable
from tests.support.rows import collect_sorted_tuples
from tests.support.stops import stopped_at_commit
from tests.support.tables import append_rows, create_df, listing, product

FILE_TIMESTAMP = "2024-10-01_14-00-00"
FILE_SCHEMA = "path string, content string"
LARGE_RECORD_COUNT = 150_000

_JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats()
    | st.text('a"\\]{,é😀\n', max_size=30),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.sampled_from(["items", "x"]), children),
    max_leaves=12,
)


def parse_streaming(data: bytes) -> list | None:
    *chunks, (selected_array_no, count, _) = json_arrays.iter_array_chunks(
        lambda: io.BytesIO(data), "items"
    )
    indexed_records = [
        entry
        for array_no, start_pos, texts in chunks
        if array_no == selected_array_no
        for entry in enumerate(texts, start_pos)
    ]
    assert selected_array_no is None or [pos for pos, _ in indexed_records] == list(
        range(count)
    )
    return (
        None
        if selected_array_no is None
        else [json.loads(text) for _, text in indexed_records]
    )


def parse_in_memory(data: bytes) -> list | None:
    try:
        document = json.loads(data.decode(), parse_constant=int)
    except ValueError:
        return None
    records = document.get("items") if isinstance(document, dict) else document
    return records if isinstance(records, list) else None


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(_JSON_VALUES, st.sampled_from([None, 2]), st.integers(1, 40), st.data())
def test_streaming_parse_matches_in_memory_parse_for_valid_truncated_and_corrupt_json(
    value, indent, read_size, data
):
    text = json.dumps(
        value, indent=indent, ensure_ascii=data.draw(st.booleans())
    ).encode()
    offset = data.draw(st.integers(0, len(text)))
    extra_byte = data.draw(st.sampled_from([b",", b"]", b'"', b"1", b"\xff"]))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(json_arrays, "CHARACTERS_PER_READ", read_size)
        patch.setattr(json_arrays, "CHARACTERS_PER_RUN", 9)
        for variant in (
            text,
            text[:offset],
            text[:offset] + text[offset + 1 :],
            text[:offset] + extra_byte + text[offset:],
        ):
            assert parse_streaming(variant) == parse_in_memory(variant)


@pytest.mark.parametrize(
    ("text", "records"),
    [
        ('{"items": [1, 2], "it\\u0065ms": [3]}', [3]),
        ('{"items": [1], "items": null}', None),
        ('{"other": [[1]], "items": [], "after": {"items": [2]}}', []),
        *[
            (text, None)
            for text in (
                "",
                "[1,]",
                "[1] 2",
                "[NaN]",
                "{1: []}",
                "\ufeff[]",
                "[" * 100_000,
            )
        ],
    ],
    ids=lambda value: str(value)[:30],
)
def test_streaming_parse_handles_edge_cases(text, records):
    assert parse_streaming(text.encode()) == records


@pytest.mark.parametrize("head", ["[", '{"items": [', '{"other": [', "[{oops}, "])
def test_streaming_parse_does_not_load_entire_file_into_memory(head):
    data = (head + ",".join([json.dumps(product("x" * 2_000))] * 20_000)).encode()
    tracemalloc.start()
    try:
        assert (
            sum(
                texts is None
                for *_, texts in json_arrays.iter_array_chunks(
                    lambda: io.BytesIO(data), "items"
                )
            )
            == 1
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < len(data) / 4


def test_validation_discards_records_from_malformed_files_and_superseded_arrays(spark):
    valid_json, invalid_json = [
        json.dumps([record] * 3_000)
        for record in (product("a", category="te"), product("b"))
    ]
    contents = {
        "cut": valid_json[:-1],
        "cutbad": invalid_json[:-1],
        "twice": f'{{"items": {invalid_json}, "items": {valid_json}}}',
        "null": None,
    }
    files_df = create_df(
        spark,
        FILE_SCHEMA,
        [
            (f"{name}_products_{FILE_TIMESTAMP}.json", content)
            for name, content in contents.items()
        ],
    )
    valid_df, errors_df, outcomes_df = validate_snapshots(files_df, "products")
    assert collect_sorted_tuples(valid_df, "supermarket", "pos") == [
        ("twice", pos) for pos in range(3_000)
    ]
    assert errors_df.isEmpty()
    assert collect_sorted_tuples(
        outcomes_df, "retailer", "outcome", "records", "invalid_records"
    ) == [
        *[(name, "unreadable", 0, 0) for name in ("cut", "cutbad", "null")],
        ("twice", "loaded", 3_000, 0),
    ]


def test_streaming_parse_yields_all_complete_records_before_truncation(monkeypatch):
    monkeypatch.setattr(json_arrays, "CHARACTERS_PER_READ", 7)
    monkeypatch.setattr(json_arrays, "CHARACTERS_PER_RUN", 100)
    records = [json.dumps(product(f"{i}]}}")) for i in range(7)]
    text = f'{{"items": [{", ".join(records)}]}}'
    for end in range(len(text)):
        *chunks, (selected_array_no, _, _) = json_arrays.iter_array_chunks(
            partial(io.BytesIO, text[:end].encode()), "items"
        )
        indexed_records = [
            entry
            for _, start_pos, texts in chunks
            for entry in enumerate(texts, start_pos)
        ]
        assert selected_array_no is None and indexed_records == [
            entry for entry in enumerate(records) if entry[1] in text[:end]
        ]


def test_salvage_recovers_only_records_dropped_by_replay(spark, tmp_path):
    valid_records = [product(str(pos), category="te") for pos in range(3_000)]
    contents = {
        "cut": json.dumps(valid_records)[:-5],
        "mixed": json.dumps([valid_records[0], product("bad"), valid_records[2]]),
        "twice": f'{{"items": {json.dumps(valid_records[5:9])}, "items": {json.dumps(valid_records[:1])}',
        "whole": json.dumps(valid_records[:2]),
        "empty": "[]",
        "null": None,
    }
    files = [
        {"path": f"{name}_products_{FILE_TIMESTAMP}.json", "content": content}
        for name, content in contents.items()
    ]
    data_dir = append_rows(tmp_path, output_files=files)

    def read_report(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(
            spark.read.parquet(
                latest_version_path(spark, f"{data_dir}/salvage/products/{name}")
            ),
            *columns,
        )

    expected_positions = [
        *[("cut", pos) for pos in range(2_999)],
        ("mixed", 0),
        ("mixed", 2),
        ("twice", 0),
    ]
    salvaged_df = archive.snapshot_salvage(spark, data_dir, data_dir)
    assert collect_sorted_tuples(salvaged_df, "supermarket", "pos", "code") == [
        (name, pos, str(pos)) for name, pos in expected_positions
    ]
    assert read_report("rejects", "pos", "field") == [(1, "category")]
    assert read_report(
        "files", "retailer", "outcome", "records", "invalid_records"
    ) == [
        ("cut", "unreadable", 2_999, 0),
        ("mixed", "rejected", 3, 1),
        ("null", "unreadable", 0, 0),
        ("twice", "unreadable", 1, 0),
    ]


def test_single_file_is_parsed_across_multiple_partitions(spark):
    files_df = create_df(
        spark,
        FILE_SCHEMA,
        [("one.json", json.dumps([product(str(i)) for i in range(60_000)]))],
    )
    assert (
        parse_snapshot_records(files_df).select(spark_partition_id()).distinct().count()
        > 3
    )


@pytest.fixture(scope="module")
def large_snapshot() -> str:
    """Return a JSON array too large for Spark to parse as a single value.

    Each record is valid as both a product and a category, and stores its array position as its code, price and id.
    """
    records = (
        product(str(pos), pos, category="te", id=pos, slug="te", note="x" * 900)
        for pos in range(LARGE_RECORD_COUNT)
    )
    content = "[" + ",\n".join(map(json.dumps, records)) + "]"
    assert len(content) > 150 * 10**6
    return content


def assert_all_records_present(df, position_column: str) -> None:
    counts_df = df.selectExpr(
        "count(*)", "count(DISTINCT pos)", f"count_if(pos = {position_column})"
    )
    assert collect_sorted_tuples(counts_df) == [(LARGE_RECORD_COUNT,) * 3]


def test_large_file_loads_fully_from_directory_and_truncated_copy_is_unreadable(
    spark, tmp_path, large_snapshot
):
    snapshot_dir = tmp_path / "a tree+#"
    snapshot_dir.mkdir()
    for name, content in {
        "whole": large_snapshot,
        "cut": large_snapshot[:-1],
        "e m+p%ty": "",
    }.items():
        (snapshot_dir / f"{name}_products_{FILE_TIMESTAMP}.json").write_text(content)
    assert_all_records_present(
        archive.snapshot_products_replay(spark, str(snapshot_dir)), "price"
    )
    outcomes = collect_sorted_tuples(
        streaming.stream_snapshot_files(spark, str(snapshot_dir)),
        "retailer",
        "outcome",
        "records",
    )
    assert outcomes == [
        ("cut", "unreadable", 0),
        ("e m+p%ty", "unreadable", 0),
        ("whole", "loaded", LARGE_RECORD_COUNT),
    ]


def test_large_file_loads_fully_from_archive(spark, tmp_path, large_snapshot):
    for entity in ("categories", "products"):
        append_rows(
            tmp_path,
            output_files=[
                {
                    "path": f"shop_{entity}_{FILE_TIMESTAMP}.json",
                    "content": large_snapshot,
                }
            ],
        )
    data_dir = append_rows(tmp_path, price_listings=[])
    assert (
        collect_sorted_tuples(
            archive.snapshot_inventory(spark, data_dir), "state", "records"
        )
        == [("ok", LARGE_RECORD_COUNT)] * 2
    )
    assert_all_records_present(
        archive.snapshot_categories_replay(spark, data_dir), "id"
    )
    assert (
        archive.archive_backfill(spark, data_dir).filter("pos = price").count()
        == LARGE_RECORD_COUNT - 1
    )


def test_backfill_inserts_only_missing_prices_and_recovers_from_interruption(
    spark, tmp_path
):
    prices = [("same", 5), ("differs", 9), ("new", 4), ("new", 3), ("free", 0), ("", 1)]
    contents = {
        f"shop_products_{FILE_TIMESTAMP}.json": json.dumps(
            [product(code, price, category="te") for code, price in prices]
        ),
        f"rejected_products_{FILE_TIMESTAMP}.json": json.dumps([product("lost")]),
        f"cut_products_{FILE_TIMESTAMP}.json": "[{",
        "a.csv": "header\n0,new,x,3,te,SHOP,2024-10-02T03:59:00Z\n1,new,x,7,te,Shop,2024-10-02T04:00:00Z\nbroken",
        "unreadable.csv": None,
    }
    files = [{"path": path, "content": content} for path, content in contents.items()]
    listings = [
        listing("same", 5, supermarket="Shop"),
        listing("same", 6),
        listing("differs", 8),
        listing("new", -1),
    ]
    data_dir = append_rows(tmp_path, output_files=files, price_listings=listings)
    backfill_dir = f"{tmp_path}/backfill"

    def read_report(name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(
            spark.read.parquet(latest_version_path(spark, f"{backfill_dir}/{name}")),
            *columns,
        )

    with stopped_at_commit(2):
        archive.archive_backfill(spark, data_dir, data_dir)
    assert collect_sorted_tuples(
        archive.archive_backfill(spark, data_dir, data_dir), "code", "price", "outcome"
    ) == [
        ("differs", 9, "conflict"),
        ("new", 3, "added"),
        ("new", 7, "added"),
        ("same", 5, "confirmed"),
    ]
    assert read_report("conflicts", "code", "price", "archive_price", "pos") == [
        ("differs", 9, 8, 1)
    ]
    assert read_report("snapshot_files", "outcome") == [
        ("loaded",),
        ("rejected",),
        ("unreadable",),
    ]
    assert read_report("snapshot_rejects", "field") == [("category",)]
    assert read_report("csv_quarantine") == [
        ("a.csv", 2, "broken"),
        ("unreadable.csv", None, None),
    ]

    append_rows(tmp_path, price_listings=[listing("new", 2)])
    archive.archive_backfill(spark, data_dir, data_dir)
    assert collect_sorted_tuples(
        VersionedTable(spark, f"{backfill_dir}/daily_prices").read()
    ) == [
        ("shop", "differs", date(2024, 10, 1), 8, None, None),
        ("shop", "new", date(2024, 10, 1), 3, "a.csv", 0),
        ("shop", "new", date(2024, 10, 2), 7, "a.csv", 1),
        ("shop", "same", date(2024, 10, 1), 5, None, None),
    ]
