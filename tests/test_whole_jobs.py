"""Tests for jobs that cannot be verified with a single SQL query, run on sample, edge-case and empty datasets."""

import pytest

from gondola.plans.crawl import sql as crawl_sql
from gondola.plans.ingest import sql as ingest_sql
from gondola.plans.stores.sql import DAILY_PRICES_WITH_LABELS
from gondola.sources.tables import SOURCES
from tests.support import brute_force
from tests.support.rows import assert_same_rows, run_sql, read_table_rows
from tests.support.tables import append_rows

pytestmark = pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])

# Maps shared column names to the names used by each source's product job, where they differ.
COLUMN_RENAMES_BY_SOURCE = {
    "rest": {"category_key": "category"},
    "graphql": {"supermarket": "retailer", "code": "sku"},
    "html": {
        "category_key": "url_categoria",
        "supermarket": "supermercado",
        "name": "titulo",
    },
}
SHARED_COLUMNS = [
    "run_id",
    "category_key",
    "page_no",
    "pos",
    "supermarket",
    "code",
    "name",
    "price",
    "precio",
]


@pytest.mark.parametrize("job", ["price_mart_build"])
def test_price_mart_matches_reference_sql_and_has_one_unique_key_per_product(
    data_dir, result
):
    key_mappings = {
        (row["source"], row["supermarket"], row["product_ref"], row.pop("product_key"))
        for row in result
    }
    assert (
        len(key_mappings)
        == len({row[:3] for row in key_mappings})
        == len({row[3] for row in key_mappings} - {None})
    )
    assert_same_rows(result, run_sql(data_dir, DAILY_PRICES_WITH_LABELS))


def build_crawl_responses(
    data_dir: str, source: str, retailers: set[str]
) -> list[dict]:
    requests_by_id = {
        row["request_id"]: row for row in read_table_rows(data_dir, "crawl_requests")
    }
    captures_by_id = {
        row["response_id"]: row
        for row in read_table_rows(data_dir, f"{source}_responses")
    }
    responses = []
    query = (
        crawl_sql.FETCH_HTML_CAPTURED
        if source == "html"
        else crawl_sql.FETCH_JSON_CAPTURED
    )
    for fetch_result in run_sql(data_dir, query):
        request = requests_by_id[fetch_result["request_id"]]
        if request["retailer"] in retailers:
            body = (
                captures_by_id[fetch_result["response_id"]]["body"]
                if fetch_result["outcome"] == "ok"
                else None
            )
            response_metadata = {
                "response_id": request["request_id"],
                "fetched_at": request["queued_at"],
            }
            responses.append(
                {
                    **request,
                    **response_metadata,
                    "status": fetch_result["status"],
                    "body": body,
                }
            )
    return sorted(responses, key=lambda row: (row["fetched_at"], row["response_id"]))


@pytest.mark.parametrize("job", ["fetch_and_ingest"])
def test_fetch_and_ingest_matches_ingesting_fetched_responses(
    tmp_path, data_dir, result
):
    reference_ingest_by_source = {
        "rest": lambda input_dir: run_sql(input_dir, ingest_sql.REST_PRODUCTS_INGEST),
        "graphql": lambda input_dir: run_sql(
            input_dir, ingest_sql.GRAPHQL_PRODUCTS_WITH_RAW_JSON
        ),
        "html": brute_force.html_products_ingest,
    }
    expected = []
    for source in SOURCES:
        retailers = {
            row["retailer"]
            for row in read_table_rows(data_dir, "retailers")
            if row["source"] == source
        }
        runs = [
            run
            for run in read_table_rows(data_dir, "crawl_runs")
            if run["retailer"] in retailers
        ]
        responses = build_crawl_responses(data_dir, source, retailers)
        response_tables = {
            f"{name}_responses": responses if name == source else [] for name in SOURCES
        }
        latest_response_by_page = {
            (row["run_id"], row["category_key"], row["page_no"], row["entity"]): row
            for row in responses
        }
        for product in reference_ingest_by_source[source](
            append_rows(tmp_path / source, crawl_runs=runs, **response_tables)
        ):
            row = {
                name: product.get(COLUMN_RENAMES_BY_SOURCE[source].get(name, name))
                for name in SHARED_COLUMNS
            }
            request_id = latest_response_by_page[
                row["run_id"], row["category_key"], row["page_no"], "products"
            ]["request_id"]
            expected.append(
                {
                    **row,
                    "leaf_pos": product.get("leaf_pos", 0),
                    "request_id": request_id,
                    "source": source,
                }
            )
    assert_same_rows(result, expected)
