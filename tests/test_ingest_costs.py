"""Check that ingestion avoids redundant per-record work. The retailer and its responses are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, parse_json, regexp_extract

from gondola.functions.json_values import merge_json_fields
from gondola.operators.validation import default_ingestion_time
from gondola.plans import crawl, ingest
from gondola.sources.tables import read_table
from tests.support.rows import collect_sorted_tuples
from tests.support.tables import (
    append_rows,
    make_category_list_response,
    create_df,
    product,
    make_response,
    make_run,
)

SHOP = {
    "retailer": "Shop",
    "source": "rest",
    "base_url": "https://shop.example.com/api",
}


@pytest.fixture
def shop_dir(spark, tmp_path) -> str:
    """Write one run with two product pages, where the first page is refetched from a different URL."""
    responses = [
        make_category_list_response(1, "te"),
        make_response(1, "te", 1, [product("stale")]),
        make_response(1, "te", 2, [product("c")]),
        make_response(
            1,
            "te",
            1,
            [product("a"), product("b")],
            url="https://shop.example.com/again",
        ),
    ]
    queue = [
        {**row, "request_id": index, "queued_at": row["fetched_at"]}
        for index, row in enumerate(responses)
    ]
    response_tables = {
        "rest_responses": responses,
        "graphql_responses": [],
        "html_responses": [],
    }
    return append_rows(
        tmp_path,
        retailers=[SHOP],
        crawl_runs=[make_run(1)],
        crawl_requests=queue,
        **response_tables
    )


def test_products_include_request_id_without_joining_responses(spark, shop_dir):
    products_df = crawl.fetch_and_ingest(spark, shop_dir)
    assert collect_sorted_tuples(products_df, "code", "request_id") == [
        ("a", 3),
        ("b", 3),
        ("c", 2),
    ]
    assert not [file for file in products_df.inputFiles() if "/answered/" in file]


def test_live_products_include_url_without_joining_response_log(spark, shop_dir):
    products_df = crawl.live_crawl_and_ingest(
        spark, shop_dir, storefronts=read_table(spark, shop_dir, "rest_responses")
    )
    offsets_df = products_df.select(
        "code", regexp_extract("url", r"skip=(\d+)", 1).alias("skip")
    )
    assert collect_sorted_tuples(offsets_df) == [("a", "0"), ("b", "0"), ("c", "24")]
    assert not [file for file in products_df.inputFiles() if "/rest/responses/" in file]


def test_existing_ingestion_time_is_detected_without_variant_get(spark, capsys):
    with_time = ['{"ingestion_time":null}', '{"a":1,"ingestion_date":{"day":1}}']
    without_time = [
        "{}",
        '{"Ingestion_Time":1}',
        '{"a":{"ingestion_time":1}}',
        '["ingestion_time"]',
        "null",
        None,
    ]
    items_df = create_df(
        spark, "text string", [(text,) for text in with_time + without_time]
    ).withColumn("item", parse_json("text"))
    result_df = default_ingestion_time(items_df.repartition(2), lit(7))
    expected = dict.fromkeys(with_time) | dict.fromkeys(without_time, 7)
    assert (
        dict(collect_sorted_tuples(result_df, "text", "default_ingestion_time"))
        == expected
    )
    result_df.explain(extended=True)
    assert "variant_get" not in capsys.readouterr().out


def test_exported_categories_are_not_revalidated_downstream(spark, shop_dir, capsys):
    categories_df = ingest.rest_categories_ingest(spark, shop_dir)
    assert collect_sorted_tuples(categories_df, "slug") == [("te",)]
    categories_df.explain()
    assert "variant" not in capsys.readouterr().out.lower()


def test_json_fields_are_merged_without_variant_get(spark, capsys):
    cases = {
        '{"z":1,"Shelf":2}': '{"z":1,"Shelf":2,"shelf":"te","seen":"now"}',
        '{"z":{"shelf":1},"a":"seen"}': '{"z":{"shelf":1},"a":"seen","shelf":"te","seen":"now"}',
        '{"seen":[1],"z":1}': '{"z":1,"shelf":"te","seen":"now"}',
        r'{"\u0073helf":0,"z":1}': '{"z":1,"shelf":"te","seen":"now"}',
        r'{"z":"ñ😀","a":"\n"}': r'{"z":"ñ😀","a":"\n","shelf":"te","seen":"now"}',
    }
    records_df = create_df(
        spark, "text string", [(text,) for text in cases]
    ).repartition(2)
    merged_json = merge_json_fields(
        parse_json("text"), col("text"), shelf=lit("te"), seen=lit("now")
    )
    result_df = records_df.withColumn("raw", merged_json)
    assert dict(collect_sorted_tuples(result_df)) == cases
    result_df.explain(extended=True)
    assert "variant_get" not in capsys.readouterr().out
