"""Tests for versioned table updates, write-time data quality rules, the catalog and scratch storage."""

import os
import shutil
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from tests.compare import collect_sorted
from tillhouse.operators.expectations import (
    Rule,
    RuleViolationError,
    Severity,
    TableSpec,
)
from tillhouse.session import setting_unless_set
from tillhouse.sources import claims, filesystem, scratch
from tillhouse.sources.catalog import Namespaces, get_table_properties
from tillhouse.sources.checked import ValidatedTable
from tillhouse.sources.tables import (
    AppendTable,
    PartitionedTable,
    SnapshotTable,
    list_data_files,
)

PARCELS = TableSpec(
    name="parcels",
    table="parcels",
    key="id",
    comment="Today's parcels.",
    properties={"quality": "gold", "grain": "id"},
    rules=(
        Rule("has_id", "id IS NOT NULL", Severity.FAIL),
        Rule("positive", "kg > 0", Severity.DROP),
        Rule("liftable", "kg < 50 OR kg = 99", Severity.DROP),
        Rule("light", "kg < 10", Severity.WARN),
    ),
)


def create_parcels_df(spark, *rows):
    return scratch.create_literal_df(spark, rows, "id bigint, kg int")


def test_write_is_idempotent_per_update_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path)).create("id bigint, kg int")
    assert collect_sorted(table.read()) == []
    table.write(create_parcels_df(spark, (1, 1)), 1).write(
        create_parcels_df(spark, (9, 9)), 1
    ).write(create_parcels_df(spark, (2, 2)))
    assert collect_sorted(table.read()) == [(1, 1), (2, 2)]
    assert collect_sorted(table.read(before=2)) == [(1, 1)]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path)).write(spark.range(1))
    with pytest.raises(PySparkException, match="no luck"):
        table.write(
            spark.range(0, 9, 1, 1).selectExpr(
                "if(id = 8, raise_error('no luck'), id) AS id"
            )
        )
    assert collect_sorted(table.read()) == [(0,)]
    assert filesystem.list_names(spark, table.path) == ["update=1"]


def test_snapshot_replaces_all_rows(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    for row_count in (3, 0, 1):
        assert table.write(spark.range(row_count)).read().count() == row_count
    assert table.superseded() == [table.folder(1)]


def test_write_overwrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "kg")
    table.write(create_parcels_df(spark, (1, 1), (2, 2), (3, 2))).write(
        create_parcels_df(spark, (4, 2))
    )
    assert collect_sorted(table.read()) == [(1, 1), (4, 2)]
    assert collect_sorted(table.read([2, 7])) == [(4, 2)]
    assert table.superseded() == [f"{table.folder(1)}/kg=2"]


def test_rules_count_all_rows_and_quarantine_dropped_rows(spark, tmp_path):
    input_df = create_parcels_df(
        spark, (1, 5), (2, 20), (3, 0), (4, None), (5, 60), (6, 99)
    )
    table = ValidatedTable(spark, str(tmp_path), PARCELS, SnapshotTable)
    table.write(input_df)
    assert (
        collect_sorted(table.read())
        == collect_sorted(PARCELS.kept(input_df))
        == [(1, 5), (2, 20), (6, 99)]
    )
    quarantined = [
        (3, 0, "positive"),
        (4, None, "liftable,positive"),
        (5, 60, "liftable"),
    ]
    assert (
        collect_sorted(table.quarantine.read())
        == collect_sorted(PARCELS.dropped(input_df))
        == quarantined
    )
    counts = [
        ("has_id", "fail", 6, 0),
        ("liftable", "drop", 4, 2),
        ("light", "warn", 2, 4),
        ("positive", "drop", 4, 2),
    ]
    assert collect_sorted(table.metrics.read().drop("tabla", "actualizacion")) == counts
    assert collect_sorted(PARCELS.metrics(input_df).drop("tabla")) == counts
    assert collect_sorted(PARCELS.warnings(table.read())) == [
        ("parcels", 2, "light"),
        ("parcels", 6, "light"),
    ]


@pytest.mark.parametrize("kind", [SnapshotTable, AppendTable])
def test_fail_rule_aborts_write_even_if_row_would_be_dropped(spark, tmp_path, kind):
    table = ValidatedTable(spark, str(tmp_path), PARCELS, kind)
    table.write(create_parcels_df(spark, (1, 5)))
    files = set(tmp_path.rglob("*"))
    with pytest.raises(RuleViolationError, match="has_id") as exc_info:
        table.write(create_parcels_df(spark, (2, 5), (None, -1)))
    assert exc_info.value.broken == {"has_id": 1}
    assert set(tmp_path.rglob("*")) == files and collect_sorted(table.read()) == [
        (1, 5)
    ]


def test_task_retries_do_not_duplicate_rows_or_metrics(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    df = spark.range(0, 100, 1, 2).selectExpr("id", "int(id % 2) AS kg")
    table = ValidatedTable(spark, str(tmp_path), PARCELS, AppendTable)
    table.write(df.mapInArrow(fail_first_attempt, df.schema))
    assert (table.read().count(), table.quarantine.read().count()) == (50, 50)
    assert collect_sorted(
        table.metrics.read().filter("regla = 'positive'"), "cumplidas", "incumplidas"
    ) == [(50, 50)]


def test_duplicate_rule_names_are_rejected():
    with pytest.raises(ValueError, match="same name"):
        TableSpec(
            name="t",
            table="t",
            key="id",
            comment="",
            properties={},
            rules=PARCELS.rules * 2,
        )


def test_catalog_table_changes_only_when_republished(spark, tmp_path):
    namespaces = Namespaces.prefixed("parcel_test_", f"{tmp_path}/namespaces")
    table = ValidatedTable(spark, str(tmp_path), PARCELS, SnapshotTable)
    table.write(create_parcels_df(spark, (1, 5)))
    table.publish(namespaces)
    table.write(create_parcels_df(spark, (2, 6)).selectExpr("*", "'x' AS note"))
    table_name = "parcel_test_gold.parcels"
    assert collect_sorted(spark.table(table_name)) == [(1, 5)]
    table.publish(namespaces)
    assert collect_sorted(spark.table(table_name)) == [(2, 6, "x")]
    assert spark.catalog.getTable(table_name).description == PARCELS.comment
    assert get_table_properties(spark, table_name).items() >= PARCELS.properties.items()


def test_publish_resolves_relative_table_path(spark, tmp_path):
    table = ValidatedTable(
        spark, os.path.relpath(tmp_path / "my shop"), PARCELS, SnapshotTable
    )
    table.write(create_parcels_df(spark, (1, 5)))
    for _ in range(2):
        table.publish(Namespaces.prefixed("relative_test_"))
        assert collect_sorted(spark.table("relative_test_gold.parcels")) == [(1, 5)]


def test_lease_is_exclusive_and_released_on_failure(spark, tmp_path):
    with pytest.raises(claims.LeaseConflictError):
        with claims.exclusive_run(spark, str(tmp_path)), claims.exclusive_run(
            spark, str(tmp_path)
        ):
            pass
    with claims.exclusive_run(spark, str(tmp_path)):
        pass


def test_active_run_renews_its_lease(spark, tmp_path):
    with claims.exclusive_run(spark, str(tmp_path), lease_seconds=4) as lease:
        time.sleep(5)
        with pytest.raises(claims.LeaseConflictError):
            claims.WriteLease(spark, str(tmp_path), lease_seconds=0.1)
        lease.check()


def test_expired_lease_is_taken_over_without_deleting_its_file(spark, tmp_path):
    stale_lease = claims.WriteLease(spark, str(tmp_path), lease_seconds=1)
    with claims.exclusive_run(spark, str(tmp_path), wait_seconds=30), pytest.raises(
        claims.LeaseConflictError
    ):
        stale_lease.renew()
    assert filesystem.list_names(spark, stale_lease.folder) == ["1"]


def test_uncommitted_update_is_ignored_and_rewritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path)).write(spark.range(1))
    spark.range(100, 103).write.parquet(table.folder(2))
    assert table.read().count() == 1
    table.write(spark.range(1, 10), 2)
    direct_read_df = spark.read.parquet(table.path, recursiveFileLookup=True)
    assert (
        collect_sorted(table.read())
        == collect_sorted(direct_read_df)
        == collect_sorted(spark.range(10))
    )
    table.expire()
    [uncommitted_path] = table.superseded()
    assert spark.read.parquet(uncommitted_path).count() == 3


def test_expire_removes_only_snapshots_from_current_application(spark, tmp_path):
    shutil.copytree(
        SnapshotTable(spark, f"{tmp_path}/other").write(spark.range(1)).path,
        tmp_path / "table",
    )
    table = SnapshotTable(spark, f"{tmp_path}/table")
    for _ in range(5):
        table.write(spark.range(1)).expire()
    assert table.updates() == [1, 5, 6]


def test_rewrite_is_visible_immediately_and_retains_external_files(
    spark, tmp_path, monkeypatch
):
    shutil.copytree(
        AppendTable(spark, f"{tmp_path}/other").write(spark.range(2)).path,
        tmp_path / "my table",
    )
    table = AppendTable(spark, f"{tmp_path}/my table").write(spark.range(2, 4))
    files = list_data_files(table.read_with_files().filter("id IN (1, 2)"))
    with monkeypatch.context() as patch:
        patch.setattr(table, "finish_rewrite", lambda: None)
        table.rewrite(
            files, lambda df: df.filter("id NOT IN (1, 2)").union(spark.range(9, 10))
        )
    assert collect_sorted(table.read()) == [(0,), (3,), (9,)]
    table.finish_rewrite()
    assert collect_sorted(spark.read.parquet(table.path, recursiveFileLookup=True)) == [
        (0,),
        (3,),
        (9,),
    ]
    assert len(table.superseded()) == 1 and table.last_update() == 2


def test_to_arrow_uri_maps_supported_schemes_and_rejects_others():
    assert filesystem.to_arrow_uri("s3a://bucket/landing") == "s3://bucket/landing"
    assert filesystem.to_arrow_uri("hdfs://cluster/landing") == "hdfs://cluster/landing"
    with pytest.raises(ValueError, match="supported schemes"):
        filesystem.to_arrow_uri("ftp://host/landing")


def test_release_deletes_scratch_files(spark):
    materialized_df = scratch.materialize(spark.range(3))
    files = [Path(file.removeprefix("file:")) for file in materialized_df.inputFiles()]
    assert scratch.row_count(materialized_df) == 3
    scratch.release(materialized_df, materialized_df, spark.range(1))
    assert files and not any(file.exists() for file in files)


def test_scratch_storage_uses_configured_checkpoint_dir(spark, tmp_path, settings):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        files = scratch.materialize(spark.range(3)).inputFiles()
    finally:
        spark.conf.unset("spark.checkpoint.dir")
    assert files and all(
        Path(file.removeprefix("file:")).is_relative_to(tmp_path) for file in files
    )


def test_temporary_setting_respects_session_config_and_is_reverted(spark, settings):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with setting_unless_set(spark, conf_key, "5"):
        assert spark.conf.get(conf_key) == "5"
    assert spark.conf.get(conf_key, None) is None
    settings({conf_key: "7"})
    with setting_unless_set(spark, conf_key, "5"):
        assert spark.conf.get(conf_key) == "7"
    assert spark.conf.get(conf_key) == "7"


def test_scratch_storage_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(cluster_session)
