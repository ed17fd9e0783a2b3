"""Compare each exact job against a SQL or brute-force reference on sample, edge-case and empty datasets."""

import pytest

from gondola.cli import JOBS
from gondola.plans.archive import sql as archive_sql
from gondola.plans.catalog import sql as catalog_sql
from gondola.plans.crawl import sql as crawl_sql
from gondola.plans.ingest import sql as ingest_sql
from gondola.plans.prices import sql as prices_sql
from gondola.plans.quality import sql as quality_sql
from gondola.plans.stores import sql as stores_sql
from gondola.streaming import sql as streaming_sql
from tests.support import brute_force
from tests.support.rows import assert_same_rows, run_sql

SQL_MODULES = (
    ingest_sql,
    crawl_sql,
    archive_sql,
    stores_sql,
    quality_sql,
    prices_sql,
    catalog_sql,
    streaming_sql,
)
EXPECTED_SQL = {
    "graphql_products_ingest": ingest_sql.GRAPHQL_PRODUCTS_WITH_RAW_JSON,
    "product_rejects": quality_sql.PRODUCT_FIELD_ERRORS,
    "category_rejects": quality_sql.CATEGORY_FIELD_ERRORS,
    **{
        job: getattr(module, job.upper())
        for module in SQL_MODULES
        for job in JOBS
        if hasattr(module, job.upper())
    },
}

pytestmark = pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])


@pytest.mark.parametrize("job", [job for job in JOBS if hasattr(brute_force, job)])
def test_job_matches_brute_force(job, data_dir, result):
    assert_same_rows(result, getattr(brute_force, job)(data_dir))


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_sql(job, data_dir, result):
    assert_same_rows(result, run_sql(data_dir, EXPECTED_SQL[job]))
