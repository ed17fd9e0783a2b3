"""Single-machine reference implementations of the jobs SQL cannot express. They share no code with the library."""

import csv
import hashlib
import io
import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import cache
from html.parser import HTMLParser
from itertools import pairwise
from pathlib import Path
from tempfile import TemporaryDirectory
from xml.etree.ElementTree import Element, SubElement
from zoneinfo import ZoneInfo

import numpy as np

from gondola.plans.archive.sql import VALID_SNAPSHOT_PRODUCTS, WITH_SNAPSHOTS
from gondola.plans.catalog.sql import LATEST_RECORDS
from gondola.plans.crawl import sql as crawl_sql
from gondola.plans.ingest import sql as ingest_sql
from gondola.plans.prices.sql import WITH_PRICES
from tests.support.rows import run_sql, read_table_rows
from tests.support.tables import append_rows

LEVELS = ["categoria_nivel_1", "categoria_nivel_2", "categoria_nivel_3"]
PARTS = {
    "titulo": ("h2", "product-title"),
    "marca": ("div", "product-brand"),
    "precio": ("span", "price-label"),
    "unidad_medida": ("span", "unidad-medida"),
}
BASIC_PARTS = list(PARTS)[:3]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("root")]

    def handle_starttag(self, tag, attrs):
        if tag == "li" and self.open[-1].tag == "li":
            self.open.pop()
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "input", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.open[-1], "text").text = data.strip()


@cache
def _tree(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    return builder.open[0]


def _text(element: Element) -> str:
    return "".join(element.itertext())


def _find_elements(scope: Element, path: str, css_class: str) -> list[Element]:
    matches = {
        element
        for element in scope.findall(f".//{path}")
        if css_class in element.get("class", "").split()
    }
    return [element for element in scope.iter() if element in matches]


def _select_keys(row: dict, *keys: str) -> dict:
    return {key: row[key] for key in keys}


@cache
def _html_pages(data_dir: str) -> dict[tuple, dict]:
    pages = {}
    for row in sorted(
        read_table_rows(data_dir, "html_responses"),
        key=lambda row: (row["fetched_at"], row["response_id"]),
    ):
        is_success = (
            row["error"] is None and row["status"] is not None and row["status"] < 400
        )
        key = row["run_id"], row["entity"], row["category_key"], row["page_no"]
        pages[key] = {**row, "body": row["body"] if is_success else None}
    return {key: page for key, page in pages.items() if page["body"] is not None}


def _listing_page(data_dir: str, run_id: int, url: str, page_no: int) -> str | None:
    return _html_pages(data_dir).get((run_id, "products", url, page_no), {}).get("body")


def _parse_page_count(html: str | None) -> int:
    pagers = [
        inner
        for box in _find_elements(_tree(html), "div", "product-pager-box")
        for inner in box.findall(".//div")
    ]
    labels = [
        _text(label)
        for pager in pagers[:1]
        for label in pager.iter()
        if label.tag in ("a", "span")
    ]
    numbers = [int(label) for label in labels if re.fullmatch("[+-]?[0-9]+", label)]
    return max((number for number in numbers if -(2**31) <= number < 2**31), default=1)


def _parse_cards(html: str | None) -> list[dict]:
    return [
        {
            "pos": pos,
            **{
                name: next(map(_text, _find_elements(card, *selector)), None)
                for name, selector in PARTS.items()
            },
        }
        for pos, card in enumerate(_find_elements(_tree(html), "div", "producto"))
    ]


def _parse_complete_cards(html: str | None, required_fields: list[str]) -> list[dict]:
    cards = [_select_keys(card, "pos", *required_fields) for card in _parse_cards(html)]
    return [card for card in cards if None not in card.values()]


def _category_cards(
    data_dir: str, run_id: int, url: str, required_fields: list[str]
) -> list[dict]:
    return [
        {"run_id": run_id, "page_no": page_no, **card}
        for page_no in range(
            1, _parse_page_count(_listing_page(data_dir, run_id, url, 0)) + 1
        )
        for card in _parse_complete_cards(
            _listing_page(data_dir, run_id, url, page_no), required_fields
        )
    ]


def _load_runs_by_id(data_dir: str) -> dict[int, dict]:
    return {run["run_id"]: run for run in read_table_rows(data_dir, "crawl_runs")}


def _group_by(rows: list[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def html_menu_ingest(data_dir: str) -> list[dict]:
    rows = []
    for run_id in _load_runs_by_id(data_dir):
        home_page = _tree(
            _html_pages(data_dir).get((run_id, "categories", "", 1), {}).get("body")
        )
        menu_paths = [
            (top.find(".//a"), middle.find(".//a"), link)
            for top in _find_elements(home_page, "li", "level1")
            for middle in _find_elements(top, "ul/li", "level2")
            for leaf in _find_elements(middle, "ul/li", "level3")
            for link in leaf.findall(".//a[@href]")[:1]
        ]
        for leaf_pos, menu_path in enumerate(menu_paths):
            names = dict(zip(LEVELS, map(_text, menu_path), strict=True))
            rows.append(
                {
                    "run_id": run_id,
                    "leaf_pos": leaf_pos,
                    **names,
                    "url": menu_path[2].get("href"),
                }
            )
    return rows


def html_products_ingest(data_dir: str) -> list[dict]:
    runs = _load_runs_by_id(data_dir)
    return [
        {
            **card,
            **_select_keys(leaf, "leaf_pos", *LEVELS),
            "url_categoria": leaf["url"],
            "ingestion_time": runs[leaf["run_id"]]["started_at"],
            "supermercado": runs[leaf["run_id"]]["retailer"],
        }
        for leaf in html_menu_ingest(data_dir)
        for card in _category_cards(data_dir, leaf["run_id"], leaf["url"], list(PARTS))
    ]


def html_sample_crawl(data_dir: str) -> list[dict]:
    def hash_url(url: str) -> str:
        return hashlib.md5(f"42:{url}".encode()).hexdigest()

    return [
        {**card, "url": url}
        for (run_id,), leaves in _group_by(html_menu_ingest(data_dir), "run_id").items()
        for url in sorted({leaf["url"] for leaf in leaves}, key=hash_url)[:3]
        for card in _category_cards(data_dir, run_id, url, BASIC_PARTS)
    ]


def html_page_requests(data_dir: str) -> list[dict]:
    rows = []
    for leaf in html_menu_ingest(data_dir):
        max_page = _parse_page_count(
            _listing_page(data_dir, leaf["run_id"], leaf["url"], 0)
        )
        base_url = leaf["url"].partition("#")[0]
        prefix = f"{base_url}{'&' if '?' in base_url else '?'}pageindex="
        common = {
            **_select_keys(leaf, "run_id", "leaf_pos"),
            "breadcrumb": " > ".join(leaf[name] for name in LEVELS),
        }
        rows += [
            {**common, "page_no": n, "max_page": max_page, "page_url": f"{prefix}{n}"}
            for n in range(1, max_page + 1)
        ]
    return rows


def html_resume_requests(data_dir: str) -> list[dict]:
    leaf_urls = {
        (leaf["run_id"], leaf["leaf_pos"]): leaf["url"]
        for leaf in html_menu_ingest(data_dir)
    }
    planned = {(run_id, url, 0): url for (run_id, _), url in leaf_urls.items()}
    for page in html_page_requests(data_dir):
        planned[
            page["run_id"], leaf_urls[page["run_id"], page["leaf_pos"]], page["page_no"]
        ] = page["page_url"]
    attempts = _group_by(
        read_table_rows(data_dir, "html_responses"),
        "entity",
        "run_id",
        "category_key",
        "page_no",
    )
    return [
        {
            **dict(zip(("run_id", "category_key", "page_no"), page, strict=True)),
            "reason": "failed" if ("products", *page) in attempts else "missing",
            "url": url,
        }
        for page, url in planned.items()
        if _listing_page(data_dir, *page) is None
    ]


def html_crawl_in_rounds(data_dir: str) -> list[dict]:
    html_retailers = {
        row["retailer"]
        for row in read_table_rows(data_dir, "retailers")
        if row["source"] == "html"
    }
    leaf_urls = {
        (leaf["run_id"], leaf["leaf_pos"]): leaf["url"]
        for leaf in html_menu_ingest(data_dir)
    }
    rounds = {(run_id, "categories", "", 1): 0 for run_id in _load_runs_by_id(data_dir)}
    rounds |= {
        (run_id, "products", url, 0): 1 for (run_id, _), url in leaf_urls.items()
    }
    for page in html_page_requests(data_dir):
        rounds[
            page["run_id"],
            "products",
            leaf_urls[page["run_id"], page["leaf_pos"]],
            page["page_no"],
        ] = 2
    key_columns = ("run_id", "entity", "category_key", "page_no")
    attempts = _group_by(read_table_rows(data_dir, "html_responses"), *key_columns)
    latest_ids = {
        page: max((row["fetched_at"], row["response_id"]) for row in rows)[1]
        for page, rows in attempts.items()
    }
    cards = html_products_ingest(data_dir)
    card_counts = Counter(
        (card["run_id"], "products", card["url_categoria"], card["page_no"])
        for card in cards
    )
    return [
        {
            **dict(zip(key_columns, page, strict=True)),
            "round_no": round_no,
            "response_id": latest_ids.get(page),
            "state": (
                "ok"
                if page in _html_pages(data_dir)
                else "failed" if page in latest_ids else "missing"
            ),
            "cards": card_counts[page],
        }
        for page, round_no in rounds.items()
        if _load_runs_by_id(data_dir)[page[0]]["retailer"] in html_retailers
    ]


def card_completeness(data_dir: str) -> list[dict]:
    return [
        {
            **_select_keys(page, "response_id", "run_id"),
            "pos": card["pos"],
            "missing": ",".join(name for name in PARTS if card[name] is None),
            "display_line": (
                None if None in display_values else " | ".join(display_values)
            ),
        }
        for page in _html_pages(data_dir).values()
        for card in _parse_cards(page["body"])
        for display_values in [[card[name] for name in BASIC_PARTS]]
    ]


def stream_html_cards(data_dir: str) -> list[dict]:
    return [
        {
            **_select_keys(page, "run_id", "category_key", "page_no", "response_id"),
            **card,
        }
        for page in _html_pages(data_dir).values()
        if page["entity"] == "products" and page["page_no"] > 0
        for card in _parse_complete_cards(page["body"], BASIC_PARTS)
    ]


def page_link_elements(data_dir: str) -> list[dict]:
    rows = []
    for page in read_table_rows(data_dir, "pages"):
        tree = _tree(page["html"])
        matches = set(tree.findall(".//li/a[@href]"))
        for pos, link in enumerate(link for link in tree.iter("a") if link in matches):
            rows.append(
                {
                    "page_id": page["page_id"],
                    "pos": pos,
                    "link_text": _text(link),
                    "href": link.get("href"),
                }
            )
    return rows


def menu_distinct_counts(data_dir: str) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "column_name": name,
            "distinct_values": len({leaf[name] for leaf in leaves}),
            "leaves": len(leaves),
        }
        for (run_id,), leaves in _group_by(html_menu_ingest(data_dir), "run_id").items()
        for name in [*LEVELS, "url"]
    ]


def menu_changes(data_dir: str) -> list[dict]:
    menus = defaultdict(lambda: defaultdict(set))
    for leaf in html_menu_ingest(data_dir):
        menus[leaf["run_id"]][leaf["url"]].add(tuple(leaf[name] for name in LEVELS))
    runs = sorted(
        map(_load_runs_by_id(data_dir).get, menus),
        key=lambda run: (run["started_at"], run["run_id"]),
    )
    return [
        {
            "run_id": run_id,
            "url": url,
            "previous_run_id": previous_run_id,
            "change_type": (
                "moved"
                if old_paths and new_paths
                else "added" if new_paths else "removed"
            ),
            "paths_before": len(old_paths),
            "paths_now": len(new_paths),
        }
        for store_runs in _group_by(runs, "retailer", "store_reference").values()
        for previous_run_id, run_id in pairwise(run["run_id"] for run in store_runs)
        for url in {*menus[previous_run_id], *menus[run_id]}
        if (old_paths := menus[previous_run_id][url])
        != (new_paths := menus[run_id][url])
    ]


def pager_undercount_audit(data_dir: str) -> list[dict]:
    rows = []
    listings = [
        page for page in _html_pages(data_dir).values() if page["entity"] == "products"
    ]
    for (run_id, url), pages in _group_by(listings, "run_id", "category_key").items():
        planned = _parse_page_count(_listing_page(data_dir, run_id, url, 0))
        shown = max(
            [planned]
            + [
                _parse_page_count(page["body"])
                for page in pages
                if 1 <= page["page_no"] <= planned
            ]
        )
        counts = {
            "planned_pages": planned,
            "shown_pages": shown,
            "missed_pages": shown - planned,
        }
        rows += [{"run_id": run_id, "category_key": url, **counts}] * (shown > planned)
    return rows


def category_work_slice(data_dir: str) -> list[dict]:
    sources = {
        "rest": (
            run_sql(data_dir, f"{ingest_sql.REST_CATEGORIES_INGEST} ORDER BY pos"),
            "slug",
            slice(15, -3),
        ),
        "graphql": (
            run_sql(data_dir, f"{ingest_sql.GRAPHQL_CATEGORIES_INGEST} ORDER BY pos"),
            "id",
            slice(18, -2),
        ),
        "html": (html_menu_ingest(data_dir), "url", slice(18, -2)),
    }
    return [
        {
            "source": source,
            "run_id": run_id,
            "category_key": key,
            "seen_no": seen_no,
            "key_count": len(keys),
        }
        for source, (categories, key_column, key_slice) in sources.items()
        for (run_id,), rows in _group_by(categories, "run_id").items()
        for keys in [dict.fromkeys(row[key_column] for row in rows)]
        for seen_no, key in list(enumerate(keys))[key_slice]
    ]


def ingest_all_retailers(data_dir: str) -> list[dict]:
    statements = {
        "rest": (ingest_sql.REST_CATEGORIES_INGEST, ingest_sql.REST_PRODUCTS_INGEST),
        "graphql": (
            ingest_sql.GRAPHQL_CATEGORIES_INGEST,
            ingest_sql.GRAPHQL_PRODUCTS_WITH_RAW_JSON,
        ),
    }
    ingested = {
        source: [run_sql(data_dir, sql) for sql in queries]
        for source, queries in statements.items()
    }
    ingested["html"] = [html_menu_ingest(data_dir), html_products_ingest(data_dir)]
    sources = {
        row["retailer"]: row["source"] for row in read_table_rows(data_dir, "retailers")
    }
    report = []
    for run_id, run in _load_runs_by_id(data_dir).items():
        source = sources.get(run["retailer"])
        categories, products = (
            sum(row["run_id"] == run_id for row in rows)
            for rows in ingested.get(source, [[], []])
        )
        outcome = (
            "loaded" if products else "no_products" if categories else "no_categories"
        )
        counts = {"category_rows": categories, "product_rows": products}
        outcome = outcome if source in ingested else "unknown_source"
        report.append(
            {
                **_select_keys(run, "run_id", "retailer"),
                "source": source,
                **counts,
                "outcome": outcome,
            }
        )
    return report


def host_request_schedule(data_dir: str) -> list[dict]:
    is_html = {
        row["retailer"]: row["source"] == "html"
        for row in read_table_rows(data_dir, "retailers")
    }
    requests = {
        (row["queued_at"], row["request_id"]): row
        for row in read_table_rows(data_dir, "crawl_requests")
    }
    send_times, schedule = defaultdict(list), []
    for (queued_at, request_id), request in sorted(requests.items()):
        host, timing = (
            re.split("[/?#]", request["url"].partition("://")[2])[0].lower(),
            [None] * 4,
        )
        if host:
            min_interval = timedelta(
                seconds=3.5 if is_html.get(request["retailer"]) else 6.25
            )
            send_at = max(
                [
                    queued_at,
                    *[previous + min_interval for previous in send_times[host][-1:]],
                ]
            )
            timing = [
                host,
                len(send_times[host]),
                send_at,
                (send_at - queued_at) // timedelta(microseconds=1),
            ]
            send_times[host].append(send_at)
        columns = ["request_id", "host", "slot", "send_at", "delay_us"]
        schedule.append(dict(zip(columns, [request_id, *timing], strict=True)))
    return schedule


def product_change_feed(data_dir: str) -> list[dict]:
    statements = {
        "rest": ingest_sql.REST_PRODUCTS_QUARANTINE,
        "graphql": ingest_sql.GRAPHQL_PRODUCTS_QUARANTINE,
    }
    sorted_runs = sorted(
        _load_runs_by_id(data_dir).values(),
        key=lambda run: (run["started_at"], run["run_id"]),
    )
    resume_requests = run_sql(data_dir, crawl_sql.CRAWL_RESUME_REQUESTS)
    changes = []
    for source, statement in statements.items():
        offers, incomplete_runs = defaultdict(dict), {
            row["run_id"] for row in resume_requests if row["source"] == source
        }
        for (run_id, code), rows in _group_by(
            run_sql(data_dir, statement), "run_id", "code"
        ).items():
            if code is None:
                incomplete_runs.add(run_id)
            else:
                offers[run_id][code] = min((row["price"], row["name"]) for row in rows)
        for store_runs in _group_by(
            sorted_runs, "retailer", "store_reference"
        ).values():
            for previous_id, current_id in pairwise(
                run["run_id"] for run in store_runs if run["run_id"] in offers
            ):
                for code in {
                    code
                    for code, _ in offers[previous_id].items()
                    ^ offers[current_id].items()
                }:
                    change_type = "changed"
                    if code not in offers[previous_id]:
                        change_type = (
                            "maybe_added" if previous_id in incomplete_runs else "added"
                        )
                    elif code not in offers[current_id]:
                        change_type = (
                            "maybe_removed"
                            if current_id in incomplete_runs
                            else "removed"
                        )
                    row = dict(
                        source=source,
                        run_id=current_id,
                        code=code,
                        previous_run_id=previous_id,
                        change_type=change_type,
                    )
                    row["price"], row["name"] = offers[current_id].get(
                        code, (None, None)
                    )
                    row["previous_price"], row["previous_name"] = offers[
                        previous_id
                    ].get(code, (None, None))
                    changes.append(row)
    return changes


def csv_exports_reload(data_dir: str) -> list[dict]:
    columns = ["code", "name", "price", "category", "supermarket", "ingestion_time"]

    def parse_record(fields: list[str]) -> dict | None:
        try:
            row = {
                name: field or None
                for name, field in zip(columns, fields[1:], strict=True)
            }
            row.update(
                price=int(fields[3]), ingestion_time=datetime.fromisoformat(fields[6])
            )
        except ValueError:
            return None
        is_valid_long = (
            re.fullmatch("[+-]?[0-9]+", fields[3]) and -(2**63) <= row["price"] < 2**63
        )
        return row if is_valid_long and row["ingestion_time"].tzinfo else None

    return [
        {
            "path": file["path"],
            "pos": pos,
            "is_valid": bool(row),
            **(row or dict.fromkeys(columns)),
        }
        for file in read_table_rows(data_dir, "output_files")
        if file["path"].endswith(".csv")
        for records in [
            list(filter(None, csv.reader(io.StringIO(file["content"], newline=""))))
        ]
        for pos, row in enumerate(map(parse_record, records[1:]))
    ]


def archive_backfill(data_dir: str) -> list[dict]:
    def get_daily_min(rows: list[dict], *columns: str) -> dict[tuple, tuple]:
        groups = defaultdict(list)
        for row in rows:
            if row["supermarket"] and row["code"] and row["price"] > 0:
                day = (
                    row["ingestion_time"]
                    .astimezone(ZoneInfo("America/Asuncion"))
                    .date()
                )
                groups[row["supermarket"].lower(), row["code"], day].append(
                    tuple(row[name] for name in columns)
                )
        return {key: min(values) for key, values in groups.items()}

    archived = {
        key: price
        for key, (price,) in get_daily_min(
            read_table_rows(data_dir, "price_listings"), "price"
        ).items()
    }
    candidates = run_sql(data_dir, VALID_SNAPSHOT_PRODUCTS) + csv_exports_reload(
        data_dir
    )
    return [
        {
            **dict(
                zip(
                    ("supermarket_key", "code", "price_date", "price", "path", "pos"),
                    key + cheapest,
                    strict=True,
                )
            ),
            "archive_price": archived.get(key),
            "outcome": {None: "added", cheapest[0]: "confirmed"}.get(
                archived.get(key), "conflict"
            ),
        }
        for key, cheapest in get_daily_min(candidates, "price", "path", "pos").items()
    ]


def _longest_repairable_prefix(content: str) -> str | None:
    for end in range(len(content), 0, -1):
        for suffix in ("", "]", "]}") * (content[end - 1] in "}]"):
            try:
                json.loads(content[:end] + suffix, parse_constant=int)
            except ValueError:
                continue
            return content[:end] + suffix
    return None


def snapshot_salvage(data_dir: str) -> list[dict]:
    unreadable = {
        row["path"]
        for row in run_sql(
            data_dir, f"{WITH_SNAPSHOTS} FROM snapshots WHERE list IS NULL"
        )
    }
    loaded = {row["path"] for row in run_sql(data_dir, VALID_SNAPSHOT_PRODUCTS)}
    repaired_files = [
        (
            {**file, "content": _longest_repairable_prefix(file["content"] or "")}
            if file["path"] in unreadable
            else file
        )
        for file in read_table_rows(data_dir, "output_files")
        if file["path"] not in loaded
    ]
    with TemporaryDirectory() as temp_dir:
        valid_products_sql = f"{WITH_SNAPSHOTS} SELECT * EXCLUDE (is_valid) FROM saved_products WHERE is_valid"
        rows = run_sql(
            append_rows(Path(temp_dir), output_files=repaired_files), valid_products_sql
        )
    return [
        {**row, "outcome": "unreadable" if row["path"] in unreadable else "rejected"}
        for row in rows
    ]


def _coerce_to_type(value, schema):
    if isinstance(schema, dict):
        return (
            {
                key: _coerce_to_type(value.get(key), dtype)
                for key, dtype in schema.items()
            }
            if type(value) is dict
            else None
        )
    if isinstance(schema, list):
        return (
            [_coerce_to_type(element, schema[0]) for element in value]
            if type(value) is list
            else None
        )
    return (
        schema(value)
        if type(value) is schema or (schema is float and type(value) is int)
        else None
    )


def graphql_product_table(data_dir: str) -> list[dict]:
    def make_fields(dtype: type, names: str) -> dict:
        return dict.fromkeys(names.split(), dtype)

    schema = {
        **make_fields(str, "sku name slug brand description unit subUnit"),
        **make_fields(
            float, "price previousPrice priceBeforeTaxes taxTotal pricePerSubUnit"
        ),
        **make_fields(float, "subQty minQty maxQty stock"),
        **make_fields(bool, "isActive isAvailable hasAgeRestriction"),
        "ean": [str],
        "taxes": [
            {
                **make_fields(str, "taxId taxName taxType"),
                **make_fields(float, "taxValue taxSubTotal"),
            }
        ],
        "promotion": {
            **make_fields(str, "type description startDateTime endDateTime"),
            "isActive": bool,
            "conditions": [make_fields(float, "quantity price")],
        },
    }
    return [
        {
            **_select_keys(record, "run_id", "category_key", "page_no", "pos"),
            **(
                _coerce_to_type(json.loads(record["item"]), schema)
                or dict.fromkeys(schema)
            ),
        }
        for record in run_sql(
            data_dir, f"{ingest_sql.WITH_INGESTED} FROM graphql_records"
        )
    ]


def graphql_category_tree(data_dir: str) -> list[dict]:
    def flatten(
        node, node_path: list[int], names: list[str], parent: str | None
    ) -> list[dict]:
        if type(node) is not dict or len(node_path) > 4:
            return []
        key, name = node.get("reference"), _coerce_to_type(node.get("name"), str)
        key = (
            str(int(key))
            if type(key) in (int, float) and key % 1 == 0
            else _coerce_to_type(key, str)
        )
        names = [*names, name or ""]
        children = (
            node["subCategories"] if type(node.get("subCategories")) is list else []
        )
        descendants = [
            row
            for pos, child in enumerate(children)
            for row in flatten(child, [*node_path, pos], names, key)
        ]
        node_row = {
            "node_path": ".".join(map(str, node_path)),
            "depth": len(node_path),
            "reference": key,
            "name": name,
        }
        return [
            {
                **node_row,
                "parent_reference": parent,
                "names_path": " > ".join(names),
                "descendants": len(descendants),
            },
            *descendants,
        ]

    return [
        {"run_id": root["run_id"], **node}
        for root in run_sql(
            data_dir, f"{ingest_sql.WITH_INGESTED} FROM graphql_category_records"
        )
        for node in flatten(json.loads(root["item"]), [root["pos"]], [], None)
    ]


def page_rank(nodes: list, links: set[tuple]) -> dict:
    """Compute PageRank scores by solving the dense linear system."""
    size = len(nodes)
    adjacency = np.array(
        [[(source, target) in links for source in nodes] for target in nodes], float
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(size) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(size, 0.15 / size),
    )
    return dict(zip(nodes, scores.tolist(), strict=True))


def related_product_rank(data_dir: str) -> list[dict]:
    rows = []
    for (retailer,), products in _group_by(
        run_sql(data_dir, f"FROM {LATEST_RECORDS}"), "retailer"
    ).items():
        related = {
            product["sku"]: product["related_products"] or [] for product in products
        }
        links = {
            (sku, other)
            for sku in related
            for other in related[sku]
            if other in related and other != sku
        }
        out_degree, in_degree = (
            Counter(link[endpoint] for link in links) for endpoint in (0, 1)
        )
        rows += [
            {
                "retailer": retailer,
                "sku": sku,
                "score": score,
                "links_in": in_degree[sku],
                "links_out": out_degree[sku],
            }
            for sku, score in page_rank(list(related), links).items()
        ]
    return rows


def seller_effects(observations: list[tuple]) -> dict:
    """Return each seller's shared item count and fixed effect, fitted to (seller, item, value) by dense least squares."""
    offer_counts = Counter(item for _, item, _ in observations)
    shared = [
        observation for observation in observations if offer_counts[observation[1]] > 1
    ]
    if not shared:
        return {}
    sellers, items, values = map(np.array, zip(*shared, strict=True))
    seller_dummies, item_dummies = (
        (column[:, None] == np.unique(column)).astype(float)
        for column in (sellers, items)
    )
    demeaned = seller_dummies - item_dummies @ (
        item_dummies.T @ seller_dummies / item_dummies.sum(axis=0)[:, None]
    )
    effects = np.linalg.lstsq(demeaned, values, rcond=1e-9)[0]
    return {
        str(name): (int(seller_dummies[:, index].sum()), float(effects[index]))
        for index, name in enumerate(np.unique(sellers))
    }


def retailer_price_levels(data_dir: str) -> list[dict]:
    return [
        {
            "month_start": month,
            "supermarket": shop,
            "products": item_count,
            "price_level": 100 * float(np.exp(effect)),
        }
        for (month,), rows in _group_by(
            run_sql(data_dir, f"{WITH_PRICES} FROM month_end"), "month_start"
        ).items()
        for observations in [
            [(row["supermarket"], row["code"], np.log(row["price"])) for row in rows]
        ]
        for shop, (item_count, effect) in seller_effects(observations).items()
    ]
