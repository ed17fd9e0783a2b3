"""Operational health metrics for the crawler."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, lit, octet_length

from gondola.functions.local_time import local_date
from gondola.operators.ranking import first_per_key, wide_quantile
from gondola.operators.responses import PAGE_KEY, is_error
from gondola.sources.tables import read_responses
from gondola.workspace import materialize


def crawl_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attempts, retries, errors, throttling, volume and latency per retailer and local day.

    Every attempt after a page's first counts as a retry, even if the first was made on an earlier day.
    """
    group_cols = ["source", "retailer", "fetch_date"]
    derived_cols = {
        "fetch_date": local_date("fetched_at"),
        "is_error": is_error(),
        "body_bytes": coalesce(octet_length("body"), lit(0)),
    }
    responses = read_responses(spark, data_dir).withColumns(derived_cols)
    attempts = materialize(
        responses.drop("method", "url", "payload", "body", "error").distinct()
    )
    totals = attempts.groupBy(*group_cols).agg(
        count("*").alias("attempts"),
        count_if("is_error").alias("errors"),
        expr("count_if(status = 429) AS throttled"),
        F.sum("body_bytes").alias("body_bytes"),
    )
    first_attempts = first_per_key(
        attempts, ["source", *PAGE_KEY], ["fetched_at", "response_id"]
    )
    return (
        totals.join(first_attempts.groupBy(*group_cols).count(), group_cols, "left")
        .join(
            wide_quantile(attempts, group_cols, "elapsed_ms", 95, "p95_ms"),
            group_cols,
            "left",
        )
        .withColumn("retries", expr("attempts - coalesce(count, 0)"))
        .select(
            *group_cols,
            "attempts",
            "retries",
            "errors",
            "throttled",
            "body_bytes",
            "p95_ms"
        )
    )
