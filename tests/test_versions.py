"""Versioned tables and merges that stop half-way."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from helioframe.plans.incremental import CatalogueTable
from helioframe.sources.sinks import write_parquet
from helioframe.sources.versions import VersionedTable


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "key int, value string")


def _read(spark, table):
    return sorted(tuple(r) for r in table.read(spark).collect())


def test_partitions_are_replaced_together(spark, scratch):
    table = VersionedTable(os.path.join(scratch, "versions"), "key")
    assert not table.exists(spark)
    table.write(_rows(spark, (1, "a"), (2, "b"), (3, "c")))
    table.write(_rows(spark, (2, "B")), _rows(spark, (2, ""), (3, "")).select("key"))
    assert _read(spark, table) == [(1, "a"), (2, "B")]
    # A writer may read the table that it changes.
    table.write(table.read(spark).filter("key = 1"), table.read(spark).select("key"))
    assert _read(spark, table) == [(1, "a")]
    table.write(_rows(spark).limit(0))
    assert table.exists(spark) and _read(spark, table) == []


EVENTS = "source int, file_path string, seq long, datetime timestamp_ntz, class string"


@pytest.mark.parametrize("left_behind", ["data/_run=stopped/month=2021-01-01", "manifests/0000000009-stopped/_temporary"])
def test_merge_after_a_stop(spark, tmp_path, left_behind):
    """Whatever an interrupted write leaves behind, the table stays and the merge can run again."""
    old = [(2, None, k, dt.datetime(2021, 1, k), "C1.0") for k in range(1, 9)]
    late = [(2, None, 20, dt.datetime(2021, 1, 3), "M1.0"), (2, None, 21, dt.datetime(2021, 2, 1), "B1.0")]
    table = CatalogueTable(str(tmp_path))
    os.makedirs(os.path.join(table.table.path, left_behind))
    assert not table.exists(spark)
    table.create(spark.createDataFrame(old, EVENTS))
    everything, increment = spark.createDataFrame(old + late, EVENTS), spark.createDataFrame(late, EVENTS)
    want = {r[3]: r[4] for r in old} | {r[3]: r[4] for r in late}
    for _ in range(2):
        table.merge(everything, increment)
        rows = table.read(spark).collect()
        assert len(rows) == len(want) and {r["datetime"]: r["class"] for r in rows} == want


def test_overwriting_drops_old_partitions_in_any_session_mode(spark, tmp_path):
    key = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(key, "dynamic")
    try:
        write_parquet(_rows(spark, (1, "a"), (2, "b")), str(tmp_path), partition_by=("key",))
        write_parquet(_rows(spark, (2, "c")), str(tmp_path), partition_by=("key",))
    finally:
        spark.conf.unset(key)
    assert [r["value"] for r in spark.read.parquet(str(tmp_path)).collect()] == ["c"]


def test_partitions_are_whole_files(spark, scratch):
    table = VersionedTable(f"{scratch}/{uuid.uuid4().hex}", "day")
    table.write(spark.range(4000).repartition(16).withColumn("day", F.col("id") % 20))
    assert table.read(spark).count() == 4000
    assert len(table.read(spark).inputFiles()) == 20
