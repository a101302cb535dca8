"""Working storage in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import is_local
from tillhouse.sources import filesystem

_materialized_folders: WeakKeyDictionary[DataFrame, filesystem.SessionFolder] = (
    WeakKeyDictionary()
)
_row_count_observations: WeakKeyDictionary[DataFrame, Observation] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return filesystem.SessionFolder(spark, _get_checkpoint_dir(spark)).path


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute `rows` once, write them to shared storage and read them back. `options` go to the Parquet writer.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    folder = filesystem.SessionFolder(spark, _get_checkpoint_dir(spark))
    observed_df = rows.observe(observation := Observation(), F.expr("count(*) AS rows"))
    observed_df.write.options(**(options or {})).partitionBy(*partition_by).parquet(
        f"{folder.path}/rows"
    )
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _materialized_folders[materialized_df], _row_count_observations[materialized_df] = (
        folder,
        observation,
    )
    return materialized_df


def row_count(rows: DataFrame) -> int:
    """Return the row count. No Spark job is triggered for a DataFrame returned by `materialize`."""
    return (
        _row_count_observations[rows].get["rows"]
        if rows in _row_count_observations
        else rows.count()
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.remove()


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize `rows` as the next state of an iterative computation, then release `previous_df`."""
    materialized_df = materialize(rows)
    release(previous_df)
    return materialized_df


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
