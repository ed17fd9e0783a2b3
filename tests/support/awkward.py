"""Generate a full set of small input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed JSON, HTML and CSV.
"""

import json
import math
from datetime import UTC, datetime, timedelta
from itertools import count
from random import Random

_SETTINGS = [
    ("Ña_Shop", "rest"),
    ("ña_shop", "rest"),
    ("a/b=c %2F{x}", "rest"),
    ("", "rest"),
    ("007", "graphql"),
    ("Graph", "graphql"),
    ("Híper Uno", "html"),
    ("legacy", "ftp"),
]
_SHOPS = ["Ña_Shop", "ña_shop", "a/b=c %2F{x}", "", "007", "🧉", "ｚ"]
_BARCODES = [
    "4006381333931",
    "0012345678905",
    "5901234123457",
    "9780201379624",
    "4003994155486",
]
_CODES = [
    *_BARCODES[:3],
    "4006381333932",
    "0000000000000",
    "17",
    "",
    "4006381333931\n",
    None,
]
_SLUGS = ["almacen", "café & té", "a~b*c", "", "7"]
_NAMES = [
    "Yerba Ñandú suave 500 g",
    "YERBA ÑANDU SUAVE 500G",
    "500 g yerba ñandú suave menta",
    "Yerba Ñandú 500 g",
    ' a, "b"\r\nc\\',
    "¡¿!",
    "",
    None,
]
# Timestamps around month and week boundaries and the start and end of daylight saving time.
_TIMESTAMPS = [
    datetime(2024, month, day, hour, 30, tzinfo=UTC) + timedelta(microseconds=micros)
    for month, day in (
        (3, 24),
        (4, 1),
        (4, 7),
        (7, 31),
        (8, 1),
        (8, 15),
        (9, 1),
        (9, 22),
        (10, 6),
    )
    for hour, micros in ((2, 0), (3, 0), (4, 120))
]
_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -1.0,
    0.0,
    0.5,
    90.0,
    100.0,
    100.0,
    101.0,
    110.0,
    500.0,
]
_BAD_VALUES = [None, 12, 15.5, "15.000", "", [], {"a": 1}, True, 2**63]
_PAYLOAD_TIMESTAMPS = [
    "2024-03-23T23:30:00",
    "2024-07-01 10:00:00.5-04:00",
    1_700_000_000,
    None,
    "2024",
    "soon",
]
_BAD_BODIES = [
    *(
        None,
        "",
        "null",
        "42",
        '"text"',
        "[]",
        "{}",
        "[null]",
        "[{}]",
        "404 Not Found",
        '{"items":[{"co',
    ),
    *(
        '{"items":null}',
        '{"items":{}}',
        '{"items":[]}<html>',
        '[{"data":null}]',
        '[{"data":{}}]',
    ),
    '[{"data":{"getProductsByCategory":{"category":{"products":"none"}},"getCategory":null}}]',
]


class _DataGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.ids = count(1)

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def some(self, factory, max_size: int = 3) -> list | None:
        """Return a random list that may be null, empty or contain nulls."""
        if self.chance(0.1):
            return None
        return [
            None if self.chance(0.1) else factory()
            for _ in range(self.randint(0, max_size))
        ]

    def spoil(self, record: dict, probability: float):
        if not self.chance(probability):
            return record
        key = self.choice(list(record))
        without_key = {name: value for name, value in record.items() if name != key}
        return self.choice(
            [
                without_key,
                {**record, key: self.choice(_BAD_VALUES)},
                self.choice(_BAD_VALUES),
            ]
        )

    def timed(self, record: dict, probability: float) -> dict:
        key = self.choice(["ingestion_time"] * 4 + ["ingestion_date"])
        return (
            {**record, key: self.choice(_PAYLOAD_TIMESTAMPS)}
            if self.chance(probability)
            else record
        )

    def category(self, slug: str, depth: int = 1):
        record = {
            "id": self.choice([7, "7", 8.0]),
            "name": self.choice(["Té", "Vinos", ""]),
            "slug": slug,
        }
        if depth and depth < 6:
            record["reference"] = (
                slug if depth == 1 else self.choice([3, "x", 2.5, True])
            )
            record["subCategories"] = self.some(
                lambda: self.category(slug, depth + 1), 2
            )
        return self.spoil(self.timed(record, 0.06), 0.05 if depth < 2 else 0.3)

    def product(self, corruption_rate: float, **fields):
        price = self.choice([1500, 1500.0, 1.5e18, " +15 ", True, -1, 0])
        record = {
            "code": self.choice(_CODES[:-1]),
            "name": self.choice(_NAMES[:-1]),
            "price": price,
            **fields,
        }
        extra = self.choice(
            [
                {},
                {"Price": 1},
                {"a.b c": None},
                {"supermarket": 3},
                {"pos": [1]},
                {"": "x"},
            ]
        )
        return self.spoil(self.timed({**record, **extra}, 0.1), corruption_rate)

    def nested_product(self):
        def make_tax():
            return self.spoil(
                {"taxId": "iva", "taxName": "IVA", "taxValue": 10, "taxSubTotal": 9.09},
                0.4,
            )

        conditions = self.some(lambda: self.spoil({"quantity": 2, "price": 90.5}, 0.4))
        promotion = self.spoil(
            {"type": "nx$", "isActive": True, "conditions": conditions}, 0.4
        )
        record = {
            "sku": self.choice("abc"),
            "name": "Agua",
            "price": 4500,
            "isAvailable": False,
        }
        eans = self.some(lambda: self.choice([*_BARCODES, 5]))
        return self.spoil(
            {
                **record,
                "ean": eans,
                "taxes": self.some(make_tax),
                "promotion": promotion,
            },
            0.5,
        )

    def card(self) -> str:
        parts = [
            f'<h2 class="product-title"> <a>{self.choice(["T&eacute;", "", "A <b>1</b>"])}</a></h2>',
            "<DIV CLASS=product-brand>&nbsp;Sol</DIV>",
            f"<span class='x price-label'>{self.randint(1, 9)}.000</span>",
            '<span class="unidad-medida">un.</span>',
        ]
        sampled_parts = [part * self.choice([0, 1, 1, 1, 1, 1, 2]) for part in parts]
        return (
            f'<div class="producto"><p><img alt="a > b">{"".join(sampled_parts)}</div>'
        )

    def menu(self) -> str:
        def render_items(level: int) -> str:
            if level > 3:
                return ""
            links = [
                f'<a href="{self.choice(_SLUGS)}{suffix}">{self.choice("XY")}</a>'
                for suffix in ("", "", "?a#b")
            ]
            labels = [
                self.choice([*links, "<a> Z </a>", "<span>S</span>"])
                for _ in range(self.randint(1, 2))
            ]
            return "".join(
                f'<ul><li class="level{level}">{label}{render_items(level + 1)}</ul>'
                for label in labels
            )

        extra_items = "".join(
            f'<li class="level3"><a href="/{n}">{n}</a>'
            for n in range(self.choice([0, 0, 22]))
        )
        return f'{render_items(1)}<li class="level1"><ul><li class="level2"><ul>{extra_items}</ul></ul></li>{self.card()}'

    def body(self, source: str, entity: str, corruption_rate: float) -> str | None:
        if self.chance(0.12):
            return self.choice(_BAD_BODIES)
        page_size = self.choice([0, 1, 2, 2, 3, 3])
        if source == "html":
            labels = self.sample(
                ["1", "2", "+3", "0", "-1", "...", "9999999999", "٣", "2.0"],
                self.randint(0, 3),
            )
            pager = "".join(f"<span>{label}</span>" for label in labels)
            pager_box = f'<div class="product-pager-box"><a>8</a><div>{pager}</div><div><a>9</a></div></div>'
            return (
                self.menu()
                if entity == "categories"
                else "".join(self.card() for _ in range(page_size)) + pager_box
            )
        if entity == "categories":
            slugs = self.choices(_SLUGS, k=4) + [
                f"extra-{n}" for n in range(self.choice([0, 0, 0, 20]))
            ]
            roots = [
                self.category(slug, int(source == "graphql")) for slug in slugs[:4]
            ]
            roots += [{"id": slug, "name": slug, "slug": slug} for slug in slugs[4:]]
            document = (
                [{"data": {"getCategory": roots}}, {"data": {}}]
                if source == "graphql"
                else roots
            )
        elif source == "rest":
            document = {
                "items": [self.product(corruption_rate) for _ in range(page_size)]
            }
        else:
            pagination = {
                "pages": self.choice([2, 2.0, "2", 2**40]),
                "total": {"value": self.choice([5, 0.5, None])},
            }
            page = {
                "category": {
                    "products": [self.nested_product() for _ in range(page_size)]
                },
                "pagination": pagination,
            }
            document = [{"data": {"getProductsByCategory": page}}]
        return json.dumps(document)

    def attempts(self, source: str, run: dict) -> list[dict]:
        corruption_rate = self.choice([0, 0, 0.2])
        pages = [
            ("categories", "", 1),
            *[("products", slug, n) for slug in _SLUGS for n in range(4)],
        ]
        return [
            {
                "response_id": next(self.ids),
                "run_id": run["run_id"],
                "retailer": (
                    self.choice(_SHOPS) if self.chance(0.05) else run["retailer"]
                ),
                "entity": entity,
                "category_key": key,
                "page_no": page_no,
                "method": self.choice(["GET", "GET", "POST", "PUT"]),
                "url": f"https://shop.example.com/{key}",
                "payload": self.choice([None, "{}", ""]),
                "status": self.choice([200] * 25 + [399, 400, 429, None]),
                "body": self.body(source, entity, corruption_rate),
                "error": "reset" if self.chance(0.02) else None,
                "fetched_at": run["started_at"]
                + timedelta(seconds=self.choice([0, 30, 60, 61, 900, 86_400])),
                "elapsed_ms": self.choice([None, -5, self.randint(0, 20_000)]),
            }
            for entity, key, page_no in pages
            for _ in range(self.choice([0, *[1] * 8, 2, 3]))
        ]

    def request(self, attempt: dict) -> dict:
        def make_header() -> dict:
            return {
                "name": self.choice(["User-Agent", "user-agent", None]),
                "value": self.choice(["a", "b", None]),
            }

        return {
            **attempt,
            "request_id": next(self.ids),
            "method": self.choice([None, "get", "Post", " GET", "PUT"]),
            "headers": self.some(make_header),
            "queued_at": attempt["fetched_at"]
            - timedelta(seconds=self.choice([-1, 0, 59, 60, 60.000001])),
        }

    def file(self) -> dict:
        entity = self.choice(["products", "products", "categories", "None"])
        timestamp = self.choice(
            ["2024-03-23_23-30-00", "2024-07-01_10-00-00"] * 4 + ["2024-02-30_10-00-00"]
        )
        retailer = self.choice(["ña_shop", "ña_shop", "A b:c%41+", "_hidden", ""])
        records = [
            (
                self.category("té", 0)
                if entity == "categories"
                else self.product(0.1, category="c")
            )
            for _ in range(self.randint(0, 3))
        ]
        name = f"{retailer}_{entity}_{timestamp}{self.choice(['.json'] * 9 + [' (copia).json'])}"
        content = self.choice(
            [*[json.dumps(records, indent=2)] * 2, json.dumps({"items": records})]
        )
        if self.chance(0.2):
            name, content = "export.csv", self.csv_text()
        content = self.choice(["", *_BAD_BODIES]) if self.chance(0.25) else content
        folder = self.choice(["out", "/_tmp/..", "a b/x=1"])
        return {
            "path": f"{folder}/{next(self.ids)}/{name}",
            "content": content,
            "modified_at": _TIMESTAMPS[0],
        }

    def csv_text(self) -> str:
        def make_record() -> str:
            name = self.choice(['"a, ""b""\n\nc"', " x\\", "", '""', '5" nail'])
            price = self.choice(
                ["15", "15", "+15", "-3", "15.0", " 15", "", str(2**63)]
            )
            time = self.choice(
                ["2024-07-01 10:00:00.5-04:00", "2024-07-01T10:00:00Z"] * 3
                + ["2024-07-01 10:00:00"]
            )
            return self.choice(
                [f"0,17,{name},{price},c,s,{time}"] * 8
                + ["", " ", "1,2", f",,,1,,,{time},"]
            )

        lines = [
            "",
            ",code,name,price,category,supermarket,ingestion_time",
            *[make_record() for _ in range(8)],
        ]
        return self.choice(["\n", "\r\n"]).join(lines) + self.choice(
            ["", "\n", '\n9,17,"cut\noff']
        )

    def listing(self) -> dict:
        ingestion_time = self.choice(_TIMESTAMPS)
        return {
            "code": self.choice(_CODES),
            "name": self.choice(_NAMES),
            "price": self.choice(
                [100] * 8 + [90, 91, 80, 120, 25, 400, 20, 500, 501, 0, -5, 10**15]
            ),
            "category": self.choice(_SLUGS[:2] * 3 + [""]),
            "supermarket": self.choice(_SHOPS),
            "ingestion_time": ingestion_time,
            "loaded_at": self.choice(_TIMESTAMPS[9:15]),
        }

    def catalog_record(self) -> dict:
        def make_number() -> float | None:
            return self.choice(_NUMBERS)

        def make_entry() -> dict:
            return {
                "label": self.choice(["Origen", " origen", " ", None]),
                "value": self.choice(["a ", "B", "", None]),
            }

        def make_category() -> dict:
            level = self.randint(1, 2)
            return {
                "reference": self.choice(["1", "2", None]),
                "name": self.choice(_NAMES),
                "level": level,
            }

        promotion = {
            "is_active": self.choice([True, True, True, False, None]),
            "start_date_time": self.choice([*_TIMESTAMPS[:20], None]),
            "end_date_time": self.choice([*_TIMESTAMPS[:20], None]),
            "conditions": self.some(
                lambda: {"quantity": make_number(), "price": make_number()}
            ),
        }
        numeric_columns = [
            "sub_qty",
            "price",
            "previous_price",
            "price_before_taxes",
            "tax_total",
            "stock",
        ]
        return {
            **{name: make_number() for name in numeric_columns},
            "record_id": next(self.ids),
            "retailer": self.choice(_SHOPS[3:]),
            "captured_at": self.choice(_TIMESTAMPS),
            "sku": self.choice([*"abcdef", "", None, f"rare-{self.randint(1, 99)}"]),
            "name": self.choice(_NAMES),
            "brand": self.choice(["Sol", " SOL ", "Sól", "\tSol", " ", None]),
            "sub_unit": self.choice(["g", "g", "g", "G", None]),
            "is_available": self.choice([True, False, None]),
            "ean": (
                self.some(lambda: self.choice(_BARCODES + _CODES), 2)
                if self.chance(0.15)
                else []
            ),
            "related_products": self.some(lambda: self.choice([*"abcz", ""])),
            "categories": self.some(make_category),
            "taxes": self.some(lambda: {"tax_sub_total": make_number()}),
            "promotion": promotion if self.chance(0.4) else None,
            "specifications": self.some(
                lambda: {
                    "title": self.choice(["T", None]),
                    "entries": self.some(make_entry),
                }
            ),
        }

    def product_card(self) -> dict:
        sizes = [
            "6 X 350 ML",
            "2x1,5lt",
            "1 kg 20un.",
            "0 g",
            "5 gramos",
            "3 lñ",
            "1.5 L",
            "2 g2",
            "",
        ]
        prices = [
            "Gs. 18.500",
            "gS 1 000,5",
            "₲5",
            "1.23",
            "1234.567",
            "9" * 16,
            "Gs..5",
            "",
            "٣",
            "5,",
        ]
        return {
            "card_id": next(self.ids),
            "titulo": f"{self.choice(_NAMES[:-1])} {self.choice(sizes)}".strip(),
            "marca": self.choice(["Sol", ""]),
            "precio": self.choice(prices),
            "unidad_medida": self.choice(["kg", "un.", None]),
            "categoria_nivel_1": self.choice(["Ofertas", "Despensa", None]),
            "categoria_nivel_2": self.choice(["Yerbas", "Vinos", None]),
            "ingestion_time": self.choice(_TIMESTAMPS[:3]),
            "supermercado": self.choice(_SHOPS[:2]),
        }

    def pair(self) -> dict:
        row = {"pair_id": next(self.ids), "is_match": self.choice([True, False, None])}
        for side in "ab":
            row[f"retailer_{side}"], row[f"name_{side}"] = self.choice(
                _SHOPS
            ), self.choice(_NAMES[:-1])
            row[f"price_{side}"] = self.choice([None, 0, -1, 100, 2**62])
        return row

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.sample(rows, len(rows) // 10)
        return self.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, guaranteeing little beyond unique ID and not-null constraints."""
    generator = _DataGenerator(seed)
    runs = [
        {
            "run_id": run_id,
            "retailer": retailer,
            "store_reference": 'ñ"1',
            "started_at": generator.choice(_TIMESTAMPS),
        }
        for run_id, (retailer, _) in enumerate([*_SETTINGS, ("unlisted", "rest")] * 4)
    ]
    for late_run in runs[::3]:
        late_run["started_at"] = _TIMESTAMPS[-1] + timedelta(
            days=generator.choice([3, 20])
        )
    logged_runs = [*runs[1:], {**runs[0], "run_id": 999}]
    response_logs = {
        f"{source}_responses": [
            attempt
            for run in logged_runs
            if dict(_SETTINGS).get(run["retailer"], "rest") == source
            or generator.chance(0.25)
            for attempt in generator.attempts(source, run)
        ]
        for source in ("rest", "graphql", "html")
    }
    requests = [
        generator.request(attempt)
        for log in response_logs.values()
        for attempt in log[::4]
    ]
    return {
        "retailers": [
            {
                "retailer": name,
                "source": source,
                "base_url": "https://shop.example.com",
                "client_id": name or None,
            }
            for name, source in _SETTINGS
        ],
        "crawl_runs": runs,
        "crawl_requests": generator.with_copies(requests),
        **{name: generator.with_copies(log) for name, log in response_logs.items()},
        "output_files": [generator.file() for _ in range(120)],
        "price_listings": generator.with_copies(
            [generator.listing() for _ in range(900)]
        ),
        "catalog_products": [generator.catalog_record() for _ in range(600)],
        "product_cards": [generator.product_card() for _ in range(150)],
        "match_labels": [generator.pair() for _ in range(40)],
        "pages": [
            {"page_id": page_id, "html": generator.choice([generator.menu(), None, ""])}
            for page_id in range(20)
        ],
    }
