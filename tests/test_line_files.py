"""Tests for outputs partitioned by run, which tasks write directly to the filesystem."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from gondola.sources.csv_files import write_csv
from gondola.sources.sinks import list_complete_versions, new_version_path
from gondola.sources.snapshots import write_snapshots
from tests.support.tables import START_TIME
from tests.test_scaling import SMALL_CLUSTER_CONF, settings

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'a "quote"',
    "a,b",
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash",
    "ñ😀",
    "#1",
    "\t",
]
SHOPS = [None, "plain", "a/b=c:d%", "two words"]


def read_file_contents(root: Path) -> list[tuple[str, str, bytes]]:
    files = [
        path for path in root.rglob("*") if path.is_file() and path.suffix != ".crc"
    ]
    return sorted(
        (str(path.parent.relative_to(root)), path.suffix, path.read_bytes())
        for path in files
    )


def test_direct_write_bypasses_spark_writers_and_matches_their_output(
    spark, tmp_path, monkeypatch
):
    values = [
        (shop, text, START_TIME if text else None, text)
        for shop in SHOPS
        for text in TEXTS
    ]
    schema = "pos int, shop string, first string, seen timestamp, last string"
    df = spark.createDataFrame([(-pos, *row) for pos, row in enumerate(values)], schema)
    partition_cols = {"retailer": col("shop"), "run": col("pos") % 2}

    def write_outputs(root: Path) -> None:
        write_csv(
            df, f"{root}/csv", partition_cols, ["first", "pos", "seen", "last"], ["pos"]
        )
        write_snapshots(
            df, f"{root}/raw", lit("name"), col("first"), partition_cols, ["pos"]
        )

    for name in ("csv", "raw"):
        (tmp_path / "existing" / name).mkdir(parents=True)
    write_outputs(tmp_path / "existing")
    for module in ("csv_files", "snapshots"):
        monkeypatch.delattr(f"gondola.sources.{module}.write_folders")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        write_outputs(tmp_path / "new 100%")
    assert read_file_contents(tmp_path / "new 100%") == read_file_contents(
        tmp_path / "existing"
    )


def test_skewed_run_is_exported_by_multiple_tasks(spark, tmp_path):
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "if(id % 100 = 0, id % 7, 0) AS key"
    )
    with settings(spark, SMALL_CLUSTER_CONF):
        write_csv(df, f"{tmp_path}/csv", {"run": col("key")}, ["id", "key"])
    files = [path.read_text().splitlines() for path in tmp_path.glob("csv/*/*.csv")]
    assert len(list(tmp_path.glob("csv/run=0/*.csv"))) > 4 and {
        lines[0] for lines in files
    } == {"id,key"}
    assert sorted(
        int(line.partition(",")[0]) for lines in files for line in lines[1:]
    ) == list(range(100_000))


def test_failed_write_does_not_publish_snapshot(spark, tmp_path):
    line_expr = expr("if(id = 99, raise_error('broken'), string(id))")
    root = new_version_path(str(tmp_path))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        with pytest.raises(Exception, match="broken"):
            write_snapshots(
                spark.range(100), root, lit("name"), line_expr, {"run": col("id")}
            )
    assert not Path(root).exists() and not list(
        list_complete_versions(spark, str(tmp_path))
    )
