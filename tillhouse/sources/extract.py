"""Read a data folder: `<entity>_raw.parquet` for each entity, and `landing_uploads.parquet`.

Each may be a single file or a folder of files. Schemas are explicit, so no schema inference job is triggered.
Reading Bronze data also tunes the session's input split size; see `tillhouse.session.read_with_small_splits`.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import Entity
from tillhouse.session import read_with_small_splits
from tillhouse.sources import filesystem

UPLOADS_SCHEMA = "upload_id bigint, entidad string, file_path string, modified_at timestamp, contenido string"


def read_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's Bronze rows."""
    path = f"{data_dir}/{entity.raw_table}.parquet"
    size_bytes = filesystem.get_size_bytes(spark, path)
    return read_with_small_splits(
        spark,
        size_bytes,
        lambda session: session.read.schema(entity.raw_schema).parquet(path),
    )


def stream_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's Bronze rows as a stream."""
    size_bytes = filesystem.get_size_bytes(
        spark, f"{data_dir}/{entity.raw_table}.parquet"
    )
    # The streaming file source only accepts a single file through a glob pattern, hence the braces.
    pattern = f"{data_dir}/{{{entity.raw_table}.parquet}}"
    return read_with_small_splits(
        spark,
        size_bytes,
        lambda session: session.readStream.schema(entity.raw_schema).parquet(pattern),
    )


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the upload log, which has one row per file upload, including the file's full text."""
    return spark.read.schema(UPLOADS_SCHEMA).parquet(
        f"{data_dir}/landing_uploads.parquet"
    )
