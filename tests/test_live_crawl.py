"""Tests for the live crawl, using in-process fake transports. No test accesses the network."""

import csv
import io
import json
import urllib.error
import urllib.request
from email.message import Message
from itertools import count, pairwise
from pathlib import Path

import pytest

from gondola.plans.crawl import (
    fetch_and_ingest,
    graphql_crawl_in_rounds,
    html_crawl_in_rounds,
    live_crawl,
    live_crawl_and_ingest,
    live_pagination,
)
from gondola.sources.transport import http_transport
from gondola.sources.versioned_table import VersionedTable
from tests.support.rows import collect_sorted_tuples
from tests.support.stops import stopped_at_commit
from tests.support.tables import (
    START_TIME,
    append_rows,
    make_category_list_response,
    product,
    make_response,
    make_run,
)

RETAILERS = [
    {
        "retailer": name,
        "source": source,
        "base_url": f"https://{name}.example.com/home?a=/",
    }
    for name, source in (("api", "rest"), ("site", "html"))
]


def request(
    request_id: int, path: str = "", retailer: str = "api", **overrides
) -> dict:
    url = f"https://{retailer}.example.com/{path}"
    return {
        "request_id": request_id,
        "retailer": retailer,
        "url": url,
        "queued_at": START_TIME,
        **overrides,
    }


def make_echo_transport(status: int):
    def send(method, url, headers, payload):
        if url.endswith("down"):
            raise ConnectionError("refused")
        return status, json.dumps([method, headers["User-Agent"], payload])

    return send


def test_each_request_is_attempted_and_logged_once(spark, tmp_path):
    post_request = request(
        2,
        method="post",
        payload="{}",
        headers=[{"name": "User-Agent", "value": "mine"}],
    )
    queue = [
        request(1, payload="{}"),
        post_request,
        post_request,
        request(3, "down"),
        request(4, method="PUT"),
    ]
    data_dir = append_rows(tmp_path, retailers=RETAILERS, crawl_requests=queue)
    live_crawl(
        spark,
        data_dir,
        data_dir,
        make_echo_transport(200),
        seconds_per_request=0,
        commit_every=3,
    )
    append_rows(
        tmp_path, crawl_requests=[request(5, retailer="site", method="PUT", url="/c")]
    )
    log_df = live_crawl(
        spark, data_dir, data_dir, make_echo_transport(404), seconds_per_request=0
    )
    assert collect_sorted_tuples(log_df.filter("source = 'html'"), "url") == [
        ("https://site.example.com/c",)
    ]
    assert collect_sorted_tuples(log_df, "request_id", "status", "body", "error") == [
        (1, 200, '["GET", "Mozilla/5.0", null]', None),
        (2, 200, '["POST", "mine", "{}"]', None),
        (3, None, None, "ConnectionError: refused"),
        (4, None, None, "ValueError: unsupported method PUT"),
        (5, 404, '["GET", "Mozilla/5.0", null]', None),
    ]


@pytest.mark.parametrize(("requests", "seconds_per_commit"), [(7, 1), (3, 100)])
def test_only_fast_batches_share_a_commit(
    spark, tmp_path, monkeypatch, requests, seconds_per_commit
):
    monkeypatch.setattr(
        "gondola.plans.crawl.fetching.monotonic",
        count(step=seconds_per_commit).__next__,
    )
    data_dir = append_rows(
        tmp_path,
        retailers=RETAILERS,
        crawl_requests=[request(n) for n in range(requests)],
    )
    log_df = live_crawl(
        spark,
        data_dir,
        data_dir,
        make_echo_transport(200),
        0,
        connections_per_host=1,
        commit_every=1,
    )
    assert [
        request_id
        for _, request_id in collect_sorted_tuples(log_df, "fetched_at", "request_id")
    ] == list(range(requests))
    assert len(list(tmp_path.glob("live_responses/versions/*.json"))) == 3


def min_request_interval(log_df) -> float:
    return min(
        (later - earlier).total_seconds()
        for (earlier,), (later,) in pairwise(
            collect_sorted_tuples(log_df, "fetched_at")
        )
    )


@pytest.mark.parametrize(
    ("requests", "commit_every", "pace", "connections"),
    [(8, 500, 0.3, 4), (3, 1, 2, 1)],
)
def test_rate_limit_applies_across_connections_and_batches(
    spark, tmp_path, requests, commit_every, pace, connections
):
    data_dir = append_rows(
        tmp_path,
        retailers=RETAILERS,
        crawl_requests=[request(n) for n in range(requests)],
    )
    log_df = live_crawl(
        spark, data_dir, None, make_echo_transport(200), pace, connections, commit_every
    )
    assert log_df.count() == requests and min_request_interval(log_df) > 0.85 * pace


@pytest.mark.parametrize(("cycle", "pace", "last_page"), [(1, 4, 2), (3, 0, 7)])
def test_live_pagination_respects_rate_limit_and_stops_on_repeated_pages(
    spark, tmp_path, cycle, pace, last_page
):
    def fake_transport(method, url, headers, payload):
        offset = int(url.partition("skip=")[2].partition("&")[0])
        return 200, json.dumps({"asked": url, "items": [offset // 24 % cycle]})

    tables = {
        "retailers": RETAILERS,
        "crawl_runs": [make_run(1, "api")],
        "rest_responses": [make_category_list_response(1, "te")],
    }
    data_dir = append_rows(tmp_path, **tables)
    rounds_df = live_pagination(
        spark, data_dir, data_dir, "rest", fake_transport, pace, connections_per_host=1
    )
    expected = [(page_no, 0, 1) for page_no in range(1, last_page)] + [
        (last_page, 1, 0)
    ]
    assert collect_sorted_tuples(rounds_df, "round_no", "broken", "records") == expected
    assert (
        min_request_interval(
            VersionedTable(spark, f"{data_dir}/live_pages/rest").read()
        )
        > 0.85 * pace
    )


def test_live_pagination_fetches_all_pages_of_each_category(spark, tmp_path):
    def fake_transport(method, url, headers, payload):
        params = json.loads(payload)[0]["variables"]["getProductsByCategoryInput"]
        products = (
            [{}, params]
            if params["currentPage"] <= int(params["categoryReference"])
            else []
        )
        return 200, json.dumps(
            [{"data": {"getProductsByCategory": {"category": {"products": products}}}}]
        )

    root_categories = [
        {"reference": page_count, "name": "", "slug": ""} for page_count in (0, 2)
    ]
    data_dir = append_rows(
        tmp_path,
        retailers=[
            {
                "retailer": "Shop",
                "source": "graphql",
                "base_url": "https://shop.example.com",
            }
        ],
        crawl_runs=[make_run(1)],
        graphql_responses=[
            make_response(1, "", 1, [{"data": {"getCategory": root_categories}}])
        ],
    )
    rounds_df = live_pagination(
        spark,
        data_dir,
        source="graphql",
        transport=fake_transport,
        seconds_per_request=0,
    )
    counts = collect_sorted_tuples(
        rounds_df, "round_no", "requested", "finished", "records"
    )
    assert counts == [(1, 2, 1, 2), (2, 1, 0, 2), (3, 1, 1, 0)]


def make_recording_transport(pages: dict[str, str], log_path: Path):
    """Return a transport that serves ``pages`` by URL and appends each requested URL to ``log_path``."""

    def send(method, url, headers, payload):
        with log_path.open("a") as log_file:
            log_file.write(f"{url}\n")
        return (200, pages[url]) if url in pages else (404, "Not here")

    return send


def read_exported_rows(export_dir: Path) -> list[list[str]]:
    part_files = sorted(max(export_dir.glob("edition=*")).rglob("*.csv"))
    return [
        row
        for path in part_files
        for row in list(csv.reader(path.read_text().splitlines()))[1:]
    ]


def test_live_responses_are_exported_and_not_refetched_after_restart(spark, tmp_path):
    def page_url(slug: str, skip: int) -> str:
        return f"https://api.example.com/items?take=24&skip={skip}&classificationName={slug}"

    categories_url = (
        "https://api.example.com/api/classifications/web?take=-1&storeType="
    )
    pages = {
        categories_url: make_category_list_response(1, "te", "café", "te")["body"],
        **{page_url("te", skip): json.dumps([product("a", "15")]) for skip in (0, 24)},
        page_url("te", 48): "[]",
        page_url("caf%C3%A9", 0): json.dumps({"items": [product("b")]}),
    }
    retailers = [
        {
            "retailer": "api",
            "source": "rest",
            "base_url": "https://api.example.com/items",
        },
        RETAILERS[1],
    ]
    data_dir = append_rows(
        tmp_path,
        retailers=retailers,
        crawl_runs=[make_run(1, "api"), make_run(2, "site")],
    )
    crawl_args = (
        spark,
        data_dir,
        data_dir,
        make_recording_transport(pages, tmp_path / "asked"),
        0.3,
        2,
    )
    with stopped_at_commit(2, after=True):
        live_crawl_and_ingest(*crawl_args)
    assert collect_sorted_tuples(
        live_crawl_and_ingest(*crawl_args), "code", "price", "url"
    ) == [
        ("a", 15, page_url("te", 0)),
        ("a", 15, page_url("te", 24)),
        ("b", 1000, page_url("caf%C3%A9", 0)),
    ]
    assert sorted((tmp_path / "asked").read_text().split()) == sorted(
        [*pages, page_url("caf%C3%A9", 24)]
    )
    log_df = VersionedTable(spark, f"{data_dir}/rest/responses").read()
    assert (
        collect_sorted_tuples(log_df, "status") == [(200,)] * 5 + [(404,)]
        and min_request_interval(log_df) > 0.85 * 0.3
    )
    assert [row[2] for row in read_exported_rows(tmp_path / "rest/categories/csv")] == [
        "te",
        "café",
        "te",
    ]
    assert [row[2:5] for row in read_exported_rows(tmp_path / "rest/products/csv")] == [
        ["1000", "café", "api"],
        *[["15", "te", "api"]] * 2,
    ]
    assert all(
        any((tmp_path / f"rest/{entity}/raw").rglob("part-*"))
        for entity in ("categories", "products")
    )


def test_fetch_and_ingest_fetches_pending_requests_and_ingests_full_log(
    spark, tmp_path
):
    bodies = [
        make_category_list_response(1, "te")["body"],
        json.dumps([product("a")]),
        json.dumps([product("b")]),
    ]
    pages = {
        f"https://api.example.com/{index}": body for index, body in enumerate(bodies)
    }
    queue = [request(0, "0", run_id=1, entity="categories", category_key="", page_no=1)]
    queue += [
        request(n, str(n), run_id=1, entity="products", category_key="te", page_no=n)
        for n in (1, 2)
    ]
    data_dir = append_rows(
        tmp_path,
        retailers=RETAILERS,
        crawl_runs=[make_run(1, "api")],
        crawl_requests=queue[:2],
    )
    live_crawl(
        spark,
        data_dir,
        data_dir,
        make_recording_transport(pages, tmp_path / "asked"),
        0,
    )
    append_rows(tmp_path, crawl_requests=queue[2:])
    products_df = fetch_and_ingest(
        spark,
        data_dir,
        data_dir,
        make_recording_transport(pages, tmp_path / "asked"),
        0,
    )
    assert collect_sorted_tuples(products_df, "request_id", "code") == [
        (1, "a"),
        (2, "b"),
    ]
    assert [row[0] for row in read_exported_rows(tmp_path / "rest/products/csv")] == [
        "a",
        "b",
    ]
    assert sorted((tmp_path / "asked").read_text().split()) == list(pages)


def test_graphql_crawl_runs_end_to_end_with_live_transport(spark, tmp_path):
    def fake_transport(method, url, headers, payload):
        params = json.loads(payload)[0]["variables"].get("getProductsByCategoryInput")
        if not params:
            return 200, json.dumps(
                [
                    {
                        "data": {
                            "getCategory": [
                                {"reference": "9", "name": "Té", "slug": "te"}
                            ]
                        }
                    }
                ]
            )
        products = [{"sku": params["categoryReference"]}] * (params["currentPage"] == 1)
        return 200, json.dumps(
            [{"data": {"getProductsByCategory": {"category": {"products": products}}}}]
        )

    retailers = [
        {
            "retailer": "Shop",
            "source": "graphql",
            "base_url": "https://shop.example.com",
        }
    ]
    data_dir = append_rows(tmp_path, retailers=retailers, crawl_runs=[make_run(1)])
    requests_df = graphql_crawl_in_rounds(
        spark, data_dir, data_dir, fake_transport, seconds_per_request=0
    )
    assert collect_sorted_tuples(requests_df, "round_no", "state") == [
        (0, "ok"),
        (1, "ok"),
        (2, "empty"),
    ]
    (snapshot,) = (tmp_path / "graphql/products/raw").rglob("part-*")
    assert json.loads(snapshot.read_text()) == {"sku": "9"}


def test_html_crawl_runs_end_to_end_and_resumes_after_restart(spark, tmp_path):
    leaf_items = "".join(
        f'<li class=level3><a href="{link}">C</a>'
        for link in ("/te?a=1#top", "/te?a=1#top", "/gone")
    )
    card = """<div class=producto><h2 class=product-title>Té</h2><div class=product-brand>Sol</div>
        <span class=price-label>1.500</span><span class=unidad-medida>un.</span></div>"""
    site = "https://site.example.com"
    pager = "<div class=product-pager-box><div><a>{}</a></div></div>"
    pages = {
        RETAILERS[1][
            "base_url"
        ]: f"<li class=level1><a>A</a><ul><li class=level2><a>B</a><ul>{leaf_items}",
        f"{site}/te?a=1#top": pager.format(2),
        f"{site}/te?a=1&pageindex=2": card + pager.format(9),
    }
    data_dir = append_rows(
        tmp_path,
        retailers=RETAILERS,
        crawl_runs=[make_run(1, "api"), make_run(2, "site")],
    )
    crawl_args = (
        spark,
        data_dir,
        data_dir,
        make_recording_transport(pages, tmp_path / "asked"),
        0,
    )
    with stopped_at_commit(2, after=True):
        html_crawl_in_rounds(*crawl_args)
    assert collect_sorted_tuples(
        html_crawl_in_rounds(*crawl_args),
        "round_no",
        "category_key",
        "page_no",
        "state",
        "cards",
    ) == [
        (0, "", 1, "ok", 0),
        (1, "/gone", 0, "failed", 0),
        (1, "/te?a=1#top", 0, "ok", 0),
        (2, "/gone", 1, "failed", 0),
        (2, "/te?a=1#top", 1, "failed", 0),
        (2, "/te?a=1#top", 2, "ok", 2),
    ]
    not_found_urls = [
        f"{site}/gone",
        f"{site}/gone?pageindex=1",
        f"{site}/te?a=1&pageindex=1",
    ]
    assert sorted((tmp_path / "asked").read_text().split()) == sorted(
        [*pages, *not_found_urls]
    )
    assert [row[:7] for row in read_exported_rows(tmp_path / "html/products/csv")] == [
        ["Té", "Sol", "1.500", "un.", *"ABC"]
    ] * 2


def test_http_transport_decodes_error_responses_with_declared_charset(monkeypatch):
    def raise_http_error(http_request, timeout):
        headers = Message()
        headers["Content-Type"] = "text/html; charset=latin-1"
        raise urllib.error.HTTPError(
            http_request.full_url,
            503,
            "busy",
            headers,
            io.BytesIO(b"ma\xf1ana " + http_request.data),
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_transport()("POST", "https://shop.example.com", {}, "{}") == (
        503,
        "mañana {}",
    )


def test_http_transport_rejects_non_http_urls():
    with pytest.raises(ValueError, match="not a web address"):
        http_transport()("GET", "file:///notes.txt", {}, None)
