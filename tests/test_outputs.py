"""Tests for the files that jobs write, read back without Spark."""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gondola import cli
from gondola.plans import archive, catalog, crawl, ingest, stores
from gondola.plans.stores.mart import check_referential_integrity
from gondola.sources.listing import list_files
from tests.support.rows import read_table_rows, collect_sorted_tuples
from tests.support.tables import (
    append_rows,
    make_category_list_response,
    listing,
    product,
    make_response,
    make_run,
)

FILE_TIMESTAMP = "2024-10-01_14-00-00"
CSV_TIMESTAMP = "2024-10-01 14:00:00.000000-04:00"
CATEGORY_TREE = [
    {"data": {"getCategory": [{"reference": "9", "name": "Té", "slug": "te"}]}},
    {"data": {"home": {}}},
]
NESTED_PRODUCT = {"sku": "A", "taxes": [{"taxValue": 10}], "promotion": None}


def get_latest_edition(folder: Path) -> Path:
    return max(folder.glob("edition=*"))


def read_json_lines(folder: Path) -> list:
    return [
        json.loads(line)
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def read_csv_rows(folder: Path) -> list[list[str]]:
    (part,) = folder.glob("*.csv")
    with part.open(newline="") as csv_file:
        return list(csv.reader(csv_file))


def read_parquet_rows(folder: Path, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            get_latest_edition(folder), columns=list(columns)
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def shops(spark, tmp_path_factory) -> str:
    menu_html = "<li class=level1><a>A</a><ul><li class=level2><a>B</a><ul><li class=level3><a href=/c>C</a>"
    card_html = """<div class=producto><h2 class=product-title>Té</h2><div class=product-brand>Sol</div>
        <span class=price-label>1.500</span><span class=unidad-medida>un.</span></div>"""
    products_body = [
        {
            "data": {
                "getProductsByCategory": {"category": {"products": [NESTED_PRODUCT]}}
            }
        }
    ]
    return append_rows(
        tmp_path_factory.mktemp("shops"),
        retailers=[
            {"retailer": name, "source": source, "base_url": "https://shop.example.com"}
            for name, source in (
                ("Shop", "rest"),
                ("Graph", "graphql"),
                ("Híper", "html"),
            )
        ],
        crawl_runs=[
            make_run(1),
            make_run(2),
            make_run(3, "Graph"),
            make_run(4, "Híper"),
        ],
        rest_responses=[
            make_category_list_response(1, "te"),
            make_response(1, "te", 1, [product("a", "15", category=5, extra=[1])]),
            make_category_list_response(2, "te"),
            make_response(2, "te", 1, [product("b"), product("c", 15.5)]),
        ],
        graphql_responses=[
            make_response(3, "", 1, CATEGORY_TREE),
            make_response(3, "9", 1, products_body),
        ],
        html_responses=[
            make_response(4, "", 1, menu_html),
            make_response(4, "/c", 1, card_html),
        ],
    )


@pytest.fixture(scope="module")
def output(shops, tmp_path_factory) -> Path:
    """Run the full ingestion twice through the CLI and return the output directory."""
    output_dir = tmp_path_factory.mktemp("output")
    for _ in range(2):
        cli.main(["ingest_all_retailers", shops, "--output", str(output_dir)])
    return output_dir


def test_raw_snapshots_are_tagged_and_include_rejected_runs(output):
    raw_dir = get_latest_edition(output / "rest/products/raw")
    valid_dir, rejected_dir = (
        raw_dir / f"retailer=Shop/run={n}/snapshot=shop_products_{FILE_TIMESTAMP}"
        for n in (1, 2)
    )
    tags = {"category": "te", "ingestion_time": "2024-10-01T14:00:00-04:00"}
    assert read_json_lines(valid_dir) == [product("a", "15", extra=[1], **tags)]
    assert read_json_lines(rejected_dir) == [
        product("b", **tags),
        product("c", 15.5, **tags),
    ]


def test_graphql_snapshots_preserve_envelopes_and_nested_values(output):
    for entity, expected in (
        ("categories", [CATEGORY_TREE]),
        ("products", [NESTED_PRODUCT]),
    ):
        raw_dir = get_latest_edition(output / f"graphql/{entity}/raw")
        assert (
            read_json_lines(
                raw_dir
                / f"retailer=Graph/run=3/snapshot=graph_{entity}_{FILE_TIMESTAMP}"
            )
            == expected
        )


def test_exports_only_valid_runs_and_reports_rejects(output):
    export_dir = get_latest_edition(output / "rest/products/csv") / "retailer=Shop"
    assert [folder.name for folder in export_dir.iterdir()] == ["run=1"]
    assert read_csv_rows(export_dir / "run=1") == [
        ["code", "name", "price", "category", "supermarket", "ingestion_time"],
        ["a", "Ñandutí a", "15", "te", "Shop", CSV_TIMESTAMP],
    ]
    rejects = read_parquet_rows(
        output / "rest/products/rejects", "run_id", "pos", "field", "input_json"
    )
    assert rejects == [(2, 1, "price", "15.5")]


def test_exports_each_retailer_and_entity_separately(output):
    def read_first_row(dataset: str, retailer: str, run_id: int) -> list[str]:
        return read_csv_rows(
            get_latest_edition(output / dataset / "csv")
            / f"retailer={retailer}/run={run_id}"
        )[1]

    assert read_first_row("rest/categories", "Shop", 2) == [
        "0",
        "Te",
        "te",
        "Shop",
        CSV_TIMESTAMP,
    ]
    assert read_first_row("graphql/categories", "Graph", 3)[:4] == [
        "9",
        "Té",
        "te",
        "Graph",
    ]
    assert read_first_row("html/categories", "H~C3~ADper", 4) == ["A", "B", "C", "/c"]
    assert read_first_row("html/products", "H~C3~ADper", 4)[:4] == [
        "Té",
        "Sol",
        "1.500",
        "un.",
    ]
    outcomes = dict(read_parquet_rows(output / "run_report", "run_id", "outcome"))
    assert outcomes == {1: "loaded", 2: "no_products", 3: "loaded", 4: "loaded"}


def test_replay_loads_rejected_run_after_snapshot_is_corrected(spark, shops, tmp_path):
    ingest.rest_products_ingest(spark, shops, str(tmp_path))
    (part,) = get_latest_edition(tmp_path / "rest/products/raw").glob(
        "*/run=2/*/part-*"
    )
    (tmp_path / "rest/products/raw/edition=unfinished").mkdir()
    assert collect_sorted_tuples(
        archive.rest_products_replay(spark, shops, str(tmp_path)), "code", "price"
    ) == [("a", 15)]
    part.write_text(part.read_text().replace("15.5", "16"))
    replayed_df = archive.rest_products_replay(spark, shops, str(tmp_path))
    assert collect_sorted_tuples(replayed_df, "code", "price") == [
        ("a", 15),
        ("b", 1000),
        ("c", 16),
    ]


def test_replay_uses_latest_snapshot_per_run_across_ingestions(spark, tmp_path):
    for name, codes in {
        "first": {1: "old", 2: "only"},
        "second": {1: "new"},
        "third": {},
    }.items():
        responses = [
            row
            for n in codes
            for row in (
                make_category_list_response(n, "te"),
                make_response(n, "te", 1, [product(codes[n])]),
            )
        ]
        data_dir = append_rows(
            tmp_path / name,
            crawl_runs=[make_run(1), make_run(2)],
            rest_responses=responses,
        )
        ingest.rest_products_ingest(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(
        archive.rest_products_replay(spark, data_dir, str(tmp_path)), "code"
    ) == [("new",), ("only",)]


def test_list_files_includes_deeply_nested_and_empty_files(spark, tmp_path):
    sizes = {"top.json": 0, "a/b/c/d/e/f/g/h/i/ñ #%20.json": 2, "a/_hidden/x.json": 0}
    for path, size in sizes.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(b"x" * size)
    assert dict(collect_sorted_tuples(list_files(spark, str(tmp_path)))) == {
        path: sizes[path] for path in sizes if "_" not in path
    }


def test_quarantine_preserves_raw_record(spark, shops, tmp_path):
    ingest.rest_products_quarantine(spark, shops, str(tmp_path))
    assert sorted(read_parquet_rows(tmp_path / "rest/products/accepted", "code")) == [
        ("a",),
        ("b",),
    ]
    ((raw_json, errors),) = read_parquet_rows(
        tmp_path / "rest/products/quarantine", "raw_json", "errors"
    )
    assert json.loads(raw_json) == product("c", 15.5)
    assert errors == [{"field": "price", "error_type": "invalid", "input_json": "15.5"}]


def test_stored_product_table_has_all_45_fields(spark, shops, tmp_path):
    catalog.graphql_product_table(spark, shops, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "graphql/product_table"))
    assert (
        len(
            stored_df.drop(
                "edition", "run_id", "category_key", "page_no", "pos"
            ).columns
        )
        == 45
    )


def test_resume_requests_include_method_url_and_payload(spark, shops, tmp_path):
    crawl.crawl_resume_requests(spark, shops, str(tmp_path))
    rest, _, graphql = sorted(
        read_parquet_rows(
            tmp_path / "requests/resume", "run_id", "method", "url", "payload"
        )
    )
    assert rest == (
        1,
        "GET",
        "https://shop.example.com?take=24&skip=24&classificationName=te",
        None,
    )
    assert (
        json.loads(graphql[3])[0]["variables"]["getProductsByCategoryInput"][
            "currentPage"
        ]
        == 2
    )


def test_builds_one_category_request_per_graphql_run(spark, shops):
    ((run_id, url, payload),) = collect_sorted_tuples(
        crawl.graphql_category_requests(spark, shops)
    )
    assert (run_id, url, len(json.loads(payload))) == (3, "https://shop.example.com", 2)


def test_initial_requests_are_queued_for_fetch_jobs(spark, shops, tmp_path):
    rest, _, graphql, html = collect_sorted_tuples(
        crawl.run_opening_requests(spark, shops, str(tmp_path))
    )
    base_url = "https://shop.example.com"
    page_key = ("categories", "", 1)
    assert rest == (
        1,
        "Shop",
        "rest",
        *page_key,
        "GET",
        f"{base_url}/api/classifications/web?take=-1&storeType=",
        None,
    )
    assert html == (4, "Híper", "html", *page_key, "GET", base_url, None)
    assert graphql[:-1] == (3, "Graph", "graphql", *page_key, "POST", base_url)
    tree_operation, _ = json.loads(graphql[-1])
    assert tree_operation["variables"] == {
        "getCategoryInput": {"clientId": None, "storeReference": "1"}
    }
    fields_per_level = [
        set(level.split()) - {"subCategories", "}"}
        for level in tree_operation["query"].split("{")[2:]
    ]
    assert [len(fields) for fields in fields_per_level] == [15] * 4

    queued_requests = pq.read_table(
        get_latest_edition(tmp_path / "requests/opening")
    ).to_pylist()
    data_dir = append_rows(
        tmp_path / "next",
        crawl_requests=queued_requests,
        retailers=read_table_rows(shops, "retailers"),
    )
    responses_df = crawl.live_crawl(
        spark, data_dir, transport=lambda *_: (200, "[]"), seconds_per_request=0
    )
    assert collect_sorted_tuples(responses_df, "run_id", "status") == [
        (run_id, 200) for run_id in (1, 2, 3, 4)
    ]


def test_graphql_crawl_saves_products_without_duplicate_requests(
    spark, shops, tmp_path
):
    for _ in range(2):
        requests_df = crawl.graphql_crawl_in_rounds(spark, shops, str(tmp_path))
        assert collect_sorted_tuples(requests_df, "round_no", "state") == [
            (0, "ok"),
            (1, "ok"),
            (2, "missing"),
        ]
    raw_dir = get_latest_edition(tmp_path / "graphql/products/raw")
    assert read_json_lines(
        raw_dir / f"retailer=Graph/run=3/snapshot=graph_products_{FILE_TIMESTAMP}"
    ) == [NESTED_PRODUCT]


def test_mart_reconciles_row_counts_and_checks_referential_integrity(spark, tmp_path):
    listings = [listing("a", 5), listing("a", 5), listing("", 5), listing(None, 0)]
    data_dir = append_rows(
        tmp_path, price_listings=listings, catalog_products=[], product_cards=[]
    )
    assert collect_sorted_tuples(
        stores.price_mart_build(spark, data_dir, data_dir), "product_ref", "sightings"
    ) == [("a", 2)]
    assert sorted(read_parquet_rows(tmp_path / "mart/quarantine", "reason")) == [
        ("no_identity",),
        ("unusable_price",),
    ]
    assert read_parquet_rows(
        tmp_path / "mart/report", "input_rows", "quarantined_rows", "kept_rows"
    ) == [(4, 2, 2)]
    keys_df = spark.range(3).toDF("product_key")
    for products_df in (keys_df.limit(2), keys_df.union(keys_df)):
        with pytest.raises(ValueError, match="exactly one product"):
            check_referential_integrity(keys_df, products_df)


def test_snapshot_is_never_overwritten(spark, tmp_path):
    def write_snapshot(name: str, *rows: dict) -> list[tuple]:
        data_dir = append_rows(tmp_path / name, price_listings=list(rows))
        return collect_sorted_tuples(
            archive.snapshot_write(spark, data_dir, str(tmp_path)),
            "records",
            "null_names",
        )

    assert write_snapshot("first", listing("ñ", 1, name=None)) == [(1, 1)]
    with pytest.raises(FileExistsError, match=f"shop_products_{FILE_TIMESTAMP}"):
        write_snapshot(
            "clash", listing("b", 2, supermarket="SHOP"), listing("b", 2, days=1)
        )
    assert write_snapshot("later", listing("b", 2, days=1)) == [(1, 0)]
    (part,) = (
        tmp_path / f"snapshots/retailer=shop/snapshot=shop_products_{FILE_TIMESTAMP}"
    ).glob("part-*")
    expected = '{"code":"ñ","name":null,"price":1,"category":"yerbas","ingestion_time":"2024-10-01T14:00:00-04:00"}\n'
    assert part.read_text() == expected


def test_export_overwrites_only_matching_supermarket_partition(spark, tmp_path):
    name = ' "a",\r\nb\\ '
    batches = [
        [listing("old", 1), listing("kept", 2, supermarket="other")],
        [listing("new", 3, name=name)],
    ]
    for batch_no, rows in enumerate(batches):
        data_dir = append_rows(tmp_path / str(batch_no), price_listings=rows)
        exported_df = archive.listings_csv_export(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(exported_df, "code", "name") == [
        ("kept", "Yerba"),
        ("new", name),
    ]
    assert read_csv_rows(tmp_path / "listings_csv/retailer=shop") == [
        ["", "code", "name", "price", "category", "supermarket", "ingestion_time"],
        ["0", "new", name, "3", "yerbas", "shop", CSV_TIMESTAMP],
    ]


def test_replay_reports_empty_rejected_and_unreadable_files(spark, tmp_path):
    # The corrupt files are synthetic test data.
    contents = {
        "my_shop": json.dumps([product("a", category="te")]).encode(),
        "rejected": json.dumps([product("a")]).encode(),
        "empty": b"[]",
        "blank": b"",
        "cut": b'[{"code',
        "binary": b'["\xff"]',
    }
    snapshot_dir = tmp_path / "saved files #1" / "a b%20c"
    snapshot_dir.mkdir(parents=True)
    for retailer, content in contents.items():
        (snapshot_dir / f"{retailer}_products_{FILE_TIMESTAMP}.json").write_bytes(
            content
        )
    valid_df = archive.snapshot_products_replay(
        spark, str(snapshot_dir.parent), str(tmp_path)
    )
    assert collect_sorted_tuples(valid_df, "path", "supermarket") == [
        (f"a b%20c/my_shop_products_{FILE_TIMESTAMP}.json", "my_shop")
    ]
    assert sorted(
        read_parquet_rows(tmp_path / "replay/products/files", "outcome", "retailer")
    ) == [
        ("empty", "empty"),
        ("loaded", "my_shop"),
        ("rejected", "rejected"),
        *[("unreadable", retailer) for retailer in ("binary", "blank", "cut")],
    ]
    assert read_parquet_rows(
        tmp_path / "replay/products/rejects", "field", "error_type"
    ) == [("category", "missing")]


def test_cli_exposes_keyword_arguments_as_options(spark, tmp_path):
    data_dir = append_rows(
        tmp_path, pages=[{"page_id": 1, "html": "<p><img src=a.png>"}]
    )
    cli.main(
        [
            "page_link_elements",
            data_dir,
            "--selector",
            "p img",
            "--attribute",
            "src",
            "--output",
            data_dir,
        ]
    )
    assert read_parquet_rows(tmp_path / "results/page_link_elements", "href") == [
        ("a.png",)
    ]
