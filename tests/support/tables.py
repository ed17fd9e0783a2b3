"""Helpers for building small input tables in tests."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gondola.sources.tables import SCHEMAS

START_TIME = datetime(2024, 10, 1, 18, tzinfo=UTC)

_id_counter = count(1)


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_df(spark: SparkSession, ddl: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples; ``ddl`` is a DDL schema or the name of an input table."""
    schema = _arrow_schema(SCHEMAS.get(ddl, ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def append_rows(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``; omitted columns are null."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, _arrow_schema(SCHEMAS[name])),
            table_dir / f"{uuid.uuid4()}.parquet",
        )
    return str(data_dir)


def make_run(run_id: int, retailer: str = "Shop", days: int = 0) -> dict:
    return {
        "run_id": run_id,
        "retailer": retailer,
        "store_reference": "1",
        "started_at": START_TIME + timedelta(days),
    }


def make_response(
    run_id: int, category_key: str, page_no: int, body, **overrides
) -> dict:
    """Build a successful response, fetched after all previous ones; a non-null, non-string body is serialized as JSON."""
    response_id = next(_id_counter)
    return {
        "response_id": response_id,
        "run_id": run_id,
        "retailer": "Shop",
        "entity": "products" if category_key else "categories",
        "category_key": category_key,
        "page_no": page_no,
        "method": "GET",
        "url": f"https://shop.example.com/{category_key}/{page_no}",
        "status": 200,
        "body": (
            body
            if body is None or isinstance(body, str)
            else json.dumps(body, ensure_ascii=False)
        ),
        "fetched_at": START_TIME + timedelta(seconds=response_id),
        **overrides,
    }


def make_category_list_response(run_id: int, *slugs: str) -> dict:
    items = [
        {"id": index, "name": slug.title(), "slug": slug}
        for index, slug in enumerate(slugs)
    ]
    return make_response(run_id, "", 1, {"items": items})


def product(code: str, price=1000, **extra_fields) -> dict:
    return {"code": code, "name": f"Ñandutí {code}", "price": price, **extra_fields}


def listing(
    code: str | None,
    price: int,
    days: float = 0,
    supermarket: str = "shop",
    **overrides,
) -> dict:
    observed_at = START_TIME + timedelta(days)
    return {
        "code": code,
        "name": "Yerba",
        "price": price,
        "category": "yerbas",
        "supermarket": supermarket,
        "ingestion_time": observed_at,
        "loaded_at": observed_at,
        **overrides,
    }
