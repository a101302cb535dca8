"""Read and write the landing folder, which has one subfolder per entity for incoming CSV and JSON files."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import file_text
from tillhouse.model import (
    ARRIVED_AT,
    ENTITIES,
    INGESTED_AT,
    LINEAGE_COLUMNS,
    SOURCE_FILE,
    Entity,
    to_ddl,
)
from tillhouse.operators.dedupe import first_per_key, last_per_key
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.session import SPLIT_SETTINGS, setting_unless_set
from tillhouse.sources import filesystem, records
from tillhouse.sources.records import Field
from tillhouse.sources.scratch import materialize, release
from tillhouse.sources.tables import AppendTable

FILE_KEY = ("entidad", "file_path")
UPLOAD_ORDER = ("modified_at", "upload_id")

LINE_POSITION_TYPE = "struct<block bigint, line bigint>"
FILES_SCHEMA = f"path string, legible boolean, header array<string>, header_place {LINE_POSITION_TYPE}, {to_ddl(LINEAGE_COLUMNS)}"

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
PARALLEL_LISTING_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)

# Limits the broadcast to a few tens of megabytes of paths and headers.
MAX_BROADCAST_FILES = 100_000

# A row may contain a whole file. Small row groups stop a reader from loading thousands of files at once.
TEXT_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def _deduplicate_uploads(
    uploads: DataFrame, dedupe_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Keep one upload per file, deduplicating on metadata only to avoid sorting the file contents."""
    selected_df = dedupe_fn(
        uploads.select(*FILE_KEY, *UPLOAD_ORDER), FILE_KEY, UPLOAD_ORDER
    )
    return uploads.join(selected_df, "upload_id", "left_semi")


def earliest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the earliest upload of each file, which is the version that incremental ingestion reads."""
    return _deduplicate_uploads(uploads, first_per_key)


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload of each file, which is the version that a full refresh reads."""
    return _deduplicate_uploads(uploads, last_per_key)


def _get_lines_with_position(text_df: DataFrame) -> DataFrame:
    """Drop blank lines and add a `place` column that orders each file's lines consistently across passes."""
    position = F.struct("block", F.monotonically_increasing_id().alias("line"))
    return text_df.filter(file_text.is_filled(F.col("contenido"))).withColumn(
        "place", position
    )


@contextmanager
def stored_text(entity: Entity, batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize a `LandingFolder.stream_text` batch as CSV lines with their positions or as parseable JSON files.

    Opening small files and validating JSON are expensive, so both are done once and reused by every pass.
    """
    is_csv = entity.file_format == "csv"
    text_df = materialize(
        (
            _get_lines_with_position(batch)
            if is_csv
            else records.filter_parseable_json(batch)
        ),
        options=TEXT_ROW_GROUP_OPTIONS,
    )
    try:
        yield text_df
    finally:
        release(text_df)


@dataclass(frozen=True)
class FileBatch:
    """A batch of `count` files: their `stored_text` and their materialized metadata from `LandingFolder.describe`.

    Text is parsed in the task that reads it; only the parsed rows are joined to the file metadata for lineage.
    """

    entity: Entity
    text: DataFrame
    files: DataFrame
    count: int

    def records(self, fields: Sequence[Field]) -> DataFrame:
        """Return one row per record, with the uncleaned columns for `fields` and the lineage columns."""
        if self.entity.file_format == "csv":
            return records.parse_csv_records(
                self._csv_rows(), fields, list(LINEAGE_COLUMNS)
            )
        return self._with_lineage(
            records.parse_json_records(self.text, fields, ["_path"], all_legible=True)
        )

    def values(self, known_fields: Sequence[Field] = ()) -> DataFrame:
        """Return one row per value, as described in `records.extract_csv_values`, with the lineage columns.

        Values that conform to one of the `known_fields` may be omitted.
        """
        if self.entity.file_format == "csv":
            return records.extract_csv_values(self._csv_rows(), list(LINEAGE_COLUMNS))
        return self._with_lineage(
            records.extract_json_values(
                self.text, ["_path"], known_fields, share_files=False, all_legible=True
            )
        )

    def _with_lineage(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        # Without a hint, Spark might broadcast the parsed rows, as it estimates their size from the compressed text.
        files_df = self.files.hint(
            "broadcast" if self.count <= MAX_BROADCAST_FILES else "shuffle_hash"
        )
        return join_lookup(
            df,
            files_df.selectExpr("path AS _path", *extra_cols, *LINEAGE_COLUMNS),
            "_path",
        ).drop("_path")

    def _csv_rows(self) -> DataFrame:
        tokens = file_text.tokenize_csv_line(F.col("contenido")).alias("tokens")
        lines_df = self._with_lineage(
            self.text.select("_path", "place", tokens), "header", "header_place"
        )
        return lines_df.withColumn("is_header", F.expr("place = header_place"))


class LandingFolder:
    """Streams files from a landing folder and writes uploads to it.

    A stream reads each path once: a file that is overwritten later is not reprocessed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.receipts = AppendTable(spark, f"{path}/receipts")

    @contextmanager
    def tuned_for_reading(self) -> Iterator[None]:
        """Temporarily tune the session for reading many small files, without overriding explicit settings.

        By default, Spark launches a task per file in a batch just to fetch its size, and repeats this on restart.
        Listing a mounted file system is fast, so in that case it is done on the driver without a job.
        """
        settings = SPLIT_SETTINGS | {
            LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)
        }
        if filesystem.qualify_path(self.spark, self.path).startswith("file:"):
            settings[PARALLEL_LISTING_THRESHOLD_KEY] = str(2**31 - 1)
        with ExitStack() as stack:
            for name, value in settings.items():
                stack.enter_context(setting_unless_set(self.spark, name, value))
            yield

    def stream_text(
        self, entity: Entity, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Stream new files as `contenido`: one row per JSON file, or one per CSV line to keep CSV files splittable."""
        # By default, Spark skips files that are more than a week older than the newest one it has seen.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        text_df = reader.text(
            self._folder(entity), wholetext=entity.file_format == "json", lineSep="\n"
        )
        metadata_cols = [
            "_metadata.file_path AS _path",
            "_metadata.file_block_start AS block",
        ]
        return text_df.selectExpr("value AS contenido", *metadata_cols)

    def describe(
        self, entity: Entity, text_df: DataFrame, checkpoint_dir: str, update: int
    ) -> DataFrame:
        """Return one `FILES_SCHEMA` row per file in a `stream_text` update checkpointed at `checkpoint_dir`.

        `text_df` is the update's `stored_text`. It omits empty files, so the file list comes from the source log.
        """
        batch_id = update - 1
        is_csv = entity.file_format == "csv"
        source_log_reader = self.spark.read.schema(
            "path string, timestamp bigint, batchId bigint"
        )
        files_df = (
            source_log_reader.json(
                f"{checkpoint_dir}/sources/0/{{{batch_id},{batch_id}.compact}}"
            )
            .filter(F.col("batchId") == batch_id)
            .selectExpr(
                "regexp_replace(path, '^([^/]*:)///', '$1/') AS path",
                "timestamp_millis(timestamp) AS time",
            )
        )
        if is_csv:
            first_lines_df = text_df.groupBy("_path").agg(
                F.min(F.struct("place", "contenido")).alias("first")
            )
            header = file_text.parse_csv_header(F.col("first.contenido")).alias(
                "header"
            )
            headers_df = first_lines_df.select(
                "_path", header, F.col("first.place").alias("header_place")
            )
        else:
            null_header_cols = [
                "NULL::array<string> AS header",
                f"NULL::{LINE_POSITION_TYPE} AS header_place",
            ]
            headers_df = text_df.selectExpr("_path", *null_header_cols)
        # Both sides have one row per file, here and in the receipts join, so broadcasting would not help.
        joined_df = self._as_uploaded(files_df, entity).join(
            headers_df.hint("merge"), F.expr("path = _path"), "left"
        )
        is_parseable = (F.lit(is_csv) | F.isnotnull("_path")).alias("legible")
        return joined_df.select(
            "path", is_parseable, "header", "header_place", *LINEAGE_COLUMNS
        )

    def read_files(self) -> DataFrame:
        """Read the folder's current non-empty files into the upload log schema used by `tillhouse.plans.landing`."""

        def read_entity_files(entity: Entity) -> DataFrame:
            text_df = self.spark.read.text(
                self._folder(entity), wholetext=True, recursiveFileLookup=True
            )
            files_df = text_df.selectExpr(
                "value",
                "_metadata.file_path AS path",
                "_metadata.file_modification_time AS time",
            )
            return self._as_uploaded(files_df, entity).withColumn(
                "entidad", F.lit(entity.name)
            )

        return union_all(map(read_entity_files, ENTITIES)).selectExpr(
            f"xxhash64(entidad, {SOURCE_FILE}) AS upload_id",
            "entidad",
            f"{SOURCE_FILE} AS file_path",
            f"{ARRIVED_AT} AS modified_at",
            "value AS contenido",
        )

    def deliver(
        self, uploads: DataFrame, entities: Sequence[Entity] = ENTITIES
    ) -> None:
        """Write uploads (entidad, file_path, modified_at, contenido) as files. Expects at most one upload per file.

        Files are written on the executors and named by a hash of their path, which prevents path traversal
        and makes a later upload of the same path overwrite the file. Object stores cannot set a file's
        modification time, so a receipt records each upload's path and time for the lineage columns.
        Call this between updates, not during one: the receipts are written after the files.
        """
        root_uri = filesystem.to_arrow_uri(filesystem.as_uri(self.spark, self.path))
        for entity in entities:
            self._folder(entity)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base_path = FileSystem.from_uri(root_uri)
            for batch in batches:
                for folder, file_name, content in zip(
                    batch["entidad"], batch["landed_as"], batch["contenido"]
                ):
                    # Write to a hidden file first, so that a failed task never exposes a partial file to readers.
                    temp_path = f"{base_path}/{folder}/.{uuid.uuid4().hex}"
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(content.as_buffer())
                    fs.move(temp_path, f"{base_path}/{folder}/{file_name}")
                yield batch.drop_columns("contenido")

        format_map = F.create_map(
            *(
                F.lit(item)
                for entity in entities
                for item in (entity.name, entity.file_format)
            )
        )
        delivery_id = self.receipts.last_update() + 1
        files_df = uploads.filter(
            F.col("entidad").isin([entity.name for entity in entities])
        ).select(
            *FILE_KEY,
            "modified_at",
            F.concat_ws(
                ".", F.sha2("file_path", 256), format_map[F.col("entidad")]
            ).alias("landed_as"),
            F.lit(delivery_id).alias("delivery"),
            "contenido",
        )
        self.receipts.write(
            files_df.mapInArrow(write_files, files_df.drop("contenido").schema),
            delivery_id,
        )

    def _folder(self, entity: Entity) -> str:
        folder = f"{self.path}/{entity.name}"
        filesystem.make_folder(self.spark, folder)
        return folder

    def _as_uploaded(self, files_df: DataFrame, entity: Entity) -> DataFrame:
        """Add lineage columns from each file's latest receipt, falling back to the file's own `path` and `time`."""
        lineage = {
            INGESTED_AT: F.current_timestamp(),
            SOURCE_FILE: F.col("path"),
            ARRIVED_AT: F.col("time"),
        }
        if self.receipts.updates():
            receipts_df = (
                self.receipts.read()
                .filter(F.col("entidad") == entity.name)
                .drop("entidad")
            )
            keyed_df = files_df.withColumn(
                "landed_as", F.substring_index("path", "/", -1)
            )
            files_df = keyed_df.join(
                last_per_key(receipts_df, ["landed_as"], ["delivery"]).hint("merge"),
                "landed_as",
                "left",
            )
            lineage |= {
                SOURCE_FILE: F.coalesce("file_path", "path"),
                ARRIVED_AT: F.coalesce("modified_at", "time"),
            }
        return files_df.withColumns(lineage)
