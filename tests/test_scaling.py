"""Tests for the physical plan properties needed to handle large and skewed input."""

import re
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from gondola.operators.batches import look_up
from gondola.operators.responses import REST, get_latest_responses
from gondola.operators.scans import expand_pages, scan_products
from gondola.operators.validation import (
    PRODUCT_FIELDS,
    validate_records,
    explode_validation_errors,
)
from gondola.plans import ingest, prices, quality
from gondola.plans.ingest.json_runs import read_log_and_runs, stage_category_lists
from gondola.session import RUNTIME_DEFAULTS, apply_defaults
from gondola.sources.sinks import write_folders
from gondola.sources.tables import read_table
from gondola.sources.versioned_table import VersionedTable
from gondola.workspace import (
    CHECKPOINT_SETTING,
    broadcast_if_small,
    materialize,
    get_shared_folder,
    stage,
)

# Disable auto-broadcast and lower the AQE thresholds so a few thousand rows are split across tasks.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_rows(spark):
    return spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "if(id % 100 = 0, id % 7, 0) AS key"
    )


def test_join_to_own_aggregate_splits_skewed_key(spark, hot_rows, plan_of):
    with settings(spark, SMALL_CLUSTER_CONF):
        joined_df = look_up(hot_rows, hot_rows.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("unit", ["BYTES", "ROWS"])
@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_broadcasts_only_within_size_limits(
    spark, hot_rows, plan_of, monkeypatch, unit, limit, join
):
    monkeypatch.setattr(f"gondola.workspace.MAX_BROADCAST_{unit}", limit)
    with settings(spark, SMALL_CLUSTER_CONF):
        assert join in plan_of(
            hot_rows.join(broadcast_if_small(spark.range(100)), "id")
        )


def test_skewed_partition_is_written_by_multiple_tasks(spark, hot_rows, tmp_path):
    with settings(spark, SMALL_CLUSTER_CONF):
        write_folders(hot_rows, str(tmp_path), {"folder": col("key")}, "csv", ["id"])
    assert len(list(tmp_path.glob("folder=0/*.csv"))) > 4


def test_category_lists_are_validated_in_parallel_regardless_of_compression(
    spark, data_dirs
):
    category_lists_df = stage_category_lists(
        *read_log_and_runs(spark, data_dirs["sample"], REST)
    )
    assert (
        len(category_lists_df.inputFiles())
        > min(spark.sparkContext.defaultParallelism, 8) // 2
    )


def test_large_page_range_is_expanded_across_partitions(spark):
    pages_df = expand_pages(spark.range(1), lit(100_000))
    assert (
        pages_df.select(spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )


def test_retries_and_duplicates_are_dropped_before_shuffle(spark, data_dirs, plan_of):
    plan = plan_of(
        get_latest_responses(read_table(spark, data_dirs["sample"], REST.table))
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan)


def test_json_is_parsed_once_per_scan_without_python_udfs(spark, data_dirs, plan_of):
    items_df = scan_products(read_table(spark, data_dirs["sample"], REST.table), REST)
    plan = plan_of(
        explode_validation_errors(
            validate_records(items_df, PRODUCT_FIELDS), ["run_id"]
        )
    )
    assert "Python" not in plan
    assert plan.count("parseJson(") == plan.count("FileScan") == 1


def test_html_is_parsed_once_per_page_type(spark, data_dirs, plan_of):
    assert (
        plan_of(ingest.html_products_ingest(spark, data_dirs["sample"])).count(
            "ArrowEvalPython"
        )
        == 3
    )
    assert (
        plan_of(quality.pager_undercount_audit(spark, data_dirs["sample"])).count(
            "ArrowEvalPython"
        )
        == 2
    )


def test_competitors_are_ranked_without_self_join(spark, data_dirs, plan_of):
    plan = plan_of(prices.competitor_price_asof(spark, data_dirs["sample"]))
    assert "Join" not in plan
    assert "GreaterThan(price,0)" in plan
    assert (
        "struct<code:string,price:bigint,supermarket:string,ingestion_time:timestamp>"
        in plan
    )


def test_prices_are_not_shuffled_after_daily_explode(spark, data_dirs, plan_of):
    plan = plan_of(prices.competitor_price_asof(spark, data_dirs["sample"]))
    after_explode, before_explode = plan.split("Generate explode")
    assert "Exchange" not in after_explode
    assert before_explode.count("Exchange") == 2


def test_large_table_lookup_pushes_down_key_range_filter(
    spark, tmp_path, monkeypatch, plan_of
):
    monkeypatch.setattr(VersionedTable, "small_write_bytes", 0)
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(100))
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,8)" in plan_of(
        table.read_keys(spark.range(5, 9))
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_SETTING: str(tmp_path)}):
            assert stage(materialize(spark.range(3))).count() == 3
    assert {folder.name.split("-")[0] for folder in tmp_path.glob("*/*")} >= {"staged"}


def test_cluster_without_checkpoint_dir_raises():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_defaults_do_not_override_session_conf(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    assert conf_key in RUNTIME_DEFAULTS
    with settings(spark, {conf_key: "5m"}):
        assert apply_defaults(spark).conf.get(conf_key) == "5m"


def test_read_table_does_not_modify_session_conf(spark, data_dirs):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_table(session, data_dirs["sample"], "retailers")
    assert session.conf.getAll == original_conf
