"""Versioned Parquet tables, with each numbered update stored in its own `update=N` folder.

An update is written to a hidden staging folder, moved into place and then committed with a marker file. Readers
only see committed updates, so writes are atomic even on filesystems that rename by copying. A failed write leaves
the table unchanged. Writes are idempotent: repeating an update ID, as a stream does after a restart, is a no-op.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources import filesystem

UPDATE_PREFIX = "update="
COMMIT_MARKER = "_schema.json"
SUPERSEDED_DIR = "_superseded"
DATA_FILE_COL = "_data_file"
COMPRESSION = "zstd"

UpdateMetadata = Mapping[str, Any]


class Table:
    """Base class for writing and listing updates. Subclasses define which updates make up the current rows."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)

    @property
    def progress(self) -> str:
        """Checkpoint location of the stream writing to this table, kept inside the table so the two stay in sync."""
        return f"{self.path}/_progress"

    def folder(self, update_id: int) -> str:
        return f"{self.path}/{UPDATE_PREFIX}{update_id}"

    def updates(self, before: int | None = None) -> list[int]:
        """Return the committed update IDs in ascending order."""
        markers = filesystem.glob_paths(
            self.spark, f"{self.path}/{UPDATE_PREFIX}*/{COMMIT_MARKER}"
        )
        update_ids = (
            int(marker.split("/")[-2].removeprefix(UPDATE_PREFIX)) for marker in markers
        )
        return sorted(
            update_id
            for update_id in update_ids
            if before is None or update_id < before
        )

    def last_update(self) -> int:
        return max(self.updates(), default=0)

    def has(self, update_id: int) -> bool:
        return filesystem.exists(
            self.spark, f"{self.folder(update_id)}/{COMMIT_MARKER}"
        )

    def schema(self) -> StructType:
        """Return the schema of the latest update. Columns missing from older files are read as null."""
        return StructType.fromJson(self._marker(self.last_update()))

    def notes(self, update_id: int | None = None) -> UpdateMetadata:
        """Return the metadata of an update (the latest by default), or an empty mapping if it does not exist."""
        update_id = self.last_update() if update_id is None else update_id
        return self._marker(update_id).get("notes", {}) if self.has(update_id) else {}

    def create(
        self,
        schema: StructType | str,
        update_id: int = 0,
        notes: UpdateMetadata | None = None,
    ) -> Self:
        """Commit an empty update. Update 0 initializes a new table so that it can be read."""
        if not (self.has(update_id) if update_id else self.updates()):
            self._set_aside(self.folder(update_id))
            self.mark(
                StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                update_id,
                notes or {},
            )
        return self

    def write(
        self,
        df: DataFrame,
        update_id: int | None = None,
        notes: UpdateMetadata | None = None,
        counters: Sequence[Column] = (),
    ) -> Self:
        """Write `df` as the given update (the next by default), adding the `counters` aggregates to its `notes`."""
        update_id = self.last_update() + 1 if update_id is None else update_id
        if not self.has(update_id):
            if self.partition_by:
                # Rebalance to avoid small files while still splitting skewed partitions across tasks.
                df = df.hint("rebalance", *self.partition_by)
            if counters:
                df = df.observe(observation := Observation(), *counters)
            with filesystem.staging_folder(self.spark, self.path) as staging_path:
                df.write.partitionBy(*self.partition_by).parquet(
                    staging_path, compression=COMPRESSION
                )
                self.commit(
                    staging_path,
                    df.schema,
                    update_id,
                    {**(notes or {}), **(observation.get if counters else {})},
                )
        return self

    def commit(
        self,
        staging_path: str,
        schema: StructType,
        update_id: int,
        notes: UpdateMetadata | None = None,
    ) -> None:
        """Commit a staging folder, replacing any uncommitted attempt. The folder may not exist for an empty update."""
        if not self.has(update_id):
            self._set_aside(self.folder(update_id))
            if filesystem.exists(self.spark, staging_path):
                filesystem.rename(self.spark, staging_path, self.folder(update_id))
            self.mark(schema, update_id, notes or {})

    def mark(self, schema: StructType, update_id: int, notes: UpdateMetadata) -> None:
        """Write the commit marker, the final step that makes an update visible to readers."""
        marker = f"{self.folder(update_id)}/{COMMIT_MARKER}"
        contents = schema.toNullable().jsonValue() | {"notes": notes}
        filesystem.write_text(self.spark, f"{marker}.partial", json.dumps(contents))
        filesystem.rename(self.spark, f"{marker}.partial", marker)

    def read_update(self, update_id: int) -> DataFrame:
        """Read the rows written by a single update."""
        return self._read([self.folder(update_id)])

    def superseded(self) -> list[str]:
        """List the obsolete files and folders that a retention job can delete."""
        return filesystem.glob_paths(self.spark, f"{self.path}/{SUPERSEDED_DIR}/*")

    def expire(self) -> None:
        """Delete the `superseded` paths that this application wrote."""
        for path in self.superseded():
            filesystem.remove_if_owned(self.spark, path)

    def _marker(self, update_id: int) -> dict[str, Any]:
        return json.loads(
            filesystem.read_text(
                self.spark, f"{self.folder(update_id)}/{COMMIT_MARKER}"
            )
        )

    def _set_aside(self, path: str) -> None:
        """Move a path to `SUPERSEDED_DIR` to hide it from readers that list files."""
        if filesystem.exists(self.spark, path):
            filesystem.rename(
                self.spark, path, f"{self.path}/{SUPERSEDED_DIR}/{uuid.uuid4().hex}"
            )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        read_options = (
            {"basePath": self.path}
            if self.partition_by
            else {"recursiveFileLookup": True}
        )
        return (
            self.spark.read.schema(self.schema())
            .options(**read_options)
            .parquet(*paths)
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self._scan(paths).drop("update")


class AppendTable(Table):
    """A table where each update appends rows.

    A rewrite replaces the rows of selected data files. Rewrites use negative update IDs and are not visible to
    streams, so let downstream readers catch up before running one.
    """

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_with_files(before).drop(DATA_FILE_COL)

    def read_with_files(self, before: int | None = None) -> DataFrame:
        """Read the table with each row's data file path in `DATA_FILE_COL`."""
        update_ids = self.updates(before)
        df = self._scan([self.folder(update_id) for update_id in update_ids])
        df = df.withColumn(DATA_FILE_COL, F.col("_metadata.file_path")).drop("update")
        replaced_files = self._replaced_but_present(min(update_ids, default=0))
        return (
            df.filter(~F.col(DATA_FILE_COL).isin(replaced_files))
            if replaced_files
            else df
        )

    def read_between(self, after_id: int, last_id: int) -> DataFrame:
        """Read the rows appended between updates `after_id` (exclusive) and `last_id` (inclusive)."""
        return self._read(
            [
                self.folder(update_id)
                for update_id in self.updates(last_id + 1)
                if update_id > after_id
            ]
        )

    def read_stream(self) -> DataFrame:
        append_glob = f"{self.path}/{UPDATE_PREFIX}[0-9]*"
        return self.spark.readStream.schema(self.schema()).parquet(
            append_glob, recursiveFileLookup=True
        )

    def location(self) -> str:
        """Return the folder containing the current rows."""
        return self.path

    def rewrite(
        self,
        files: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        split_by: Sequence[str] = (),
    ) -> None:
        """Replace the rows in `files` (`DATA_FILE_COL` values) with `transform(df)`, atomically for this class's readers.

        Output is split into separate files by the `split_by` columns, which are not retained. Replaced files are
        deleted if this application wrote them; otherwise they are moved to `SUPERSEDED_DIR`.
        """
        self.finish_rewrite()
        df = transform(self._read([unquote(file) for file in files]))
        with filesystem.staging_folder(self.spark, self.path) as staging_path:
            df.write.partitionBy(*self.partition_by, *split_by).parquet(
                staging_path, compression=COMPRESSION
            )
            self.commit(
                staging_path,
                self.schema(),
                min(0, *self.updates()) - 1,
                {"replaces": list(files)},
            )
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Clean up the files replaced by the latest rewrite, if its cleanup has not completed."""
        update_id = min(0, *self.updates())
        if replaced_files := self._replaced_but_present(update_id):
            for file in map(unquote, replaced_files):
                if not filesystem.remove_if_owned(self.spark, file):
                    self._set_aside(file)
            filesystem.write_text(self.spark, f"{self.folder(update_id)}/_finished", "")

    def _replaced_but_present(self, update_id: int) -> list[str]:
        is_finished = update_id >= 0 or filesystem.exists(
            self.spark, f"{self.folder(update_id)}/_finished"
        )
        return [] if is_finished else self.notes(update_id)["replaces"]


def list_data_files(df: DataFrame) -> list[str]:
    """Return the distinct data file paths of rows read with `AppendTable.read_with_files`."""
    return [file for (file,) in df.select(DATA_FILE_COL).distinct().collect()]


class SnapshotTable(Table):
    """A table where each update is a full snapshot that replaces all rows."""

    def read(self, before: int | None = None) -> DataFrame:
        return self._read(
            [self.folder(update_id) for update_id in self.updates(before)[-1:]]
        )

    def location(self) -> str:
        """Return the folder containing the current rows."""
        return self.folder(self.last_update())

    def superseded(self) -> list[str]:
        """List obsolete paths, retaining the previous snapshot for replayed updates and in-flight readers."""
        return [*map(self.folder, self.updates()[:-2]), *super().superseded()]


class PartitionedTable(Table):
    """A table with dynamic partition overwrite. An update with `replaces_all` in its metadata overwrites all partitions.

    Each commit also maps every partition to the update that holds it, so reads avoid listing earlier updates.
    """

    def __init__(self, spark: SparkSession, path: str, partition_col: str):
        super().__init__(spark, path, [partition_col])
        self.prefix = f"{partition_col}="

    def mark(self, schema: StructType, update_id: int, notes: UpdateMetadata) -> None:
        names = filesystem.list_names(self.spark, self.folder(update_id))
        written = [name for name in names if name.startswith(self.prefix)]
        existing = {} if notes.get("replaces_all") else self._holders()
        super().mark(
            schema,
            update_id,
            {**notes, "partitions": existing | dict.fromkeys(written, update_id)},
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the given partition values (numbers or dates)."""
        manifest = self._holders()
        selected = (
            manifest
            if partitions is None
            else [f"{self.prefix}{value}" for value in partitions]
        )
        return self._read(
            [
                f"{self.folder(manifest[name])}/{name}"
                for name in selected
                if name in manifest
            ]
        )

    def superseded(self) -> list[str]:
        active_folders = {
            f"{self.folder(update_id)}/{name}"
            for name, update_id in self._holders().items()
        }
        stored_paths = filesystem.glob_paths(
            self.spark, f"{self.path}/{UPDATE_PREFIX}*/{self.prefix}*"
        )
        all_folders = {
            "/".join([self.path, *path.split("/")[-2:]]) for path in stored_paths
        }
        return [*sorted(all_folders - active_folders), *super().superseded()]

    def _holders(self) -> dict[str, int]:
        return self.notes()["partitions"] if self.updates() else {}
