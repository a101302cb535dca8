"""Remove boilerplate lines shared by many documents, such as menus and footers. Uses only built-in Spark functions.

Lines are normalized by trimming whitespace and lowercasing ASCII letters. A `LineIndex` stores the document frequency
of each normalized line's 128-bit hash in levelled, sorted runs, like a log-structured merge (LSM) tree, so a corpus
can be ingested incrementally without rereading earlier text.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    ascii_lower,
    key_columns,
    text_or_empty,
    unique_column_name,
    with_annotation,
)
from tillhouse.operators.joins import join_lookup
from tillhouse.sources import filesystem
from tillhouse.sources.catalog import sql_literal
from tillhouse.sources.scratch import materialize, release, create_scratch_folder

RUN_SCHEMA = "line_hash binary, documents bigint"
RUN_NAME = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)-buckets-(\d+)-\w+")
COMPLETION_MARKER = "_COMPLETE"


class Run(NamedTuple):
    """A sorted run of the hashes counted in batches `first` to `last`, with cumulative document counts as of `last`."""

    level: int
    first: int
    last: int
    buckets: int
    path: str


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def line_hashes(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return (`DOCUMENT_KEY`, zero-based line_number, line_hash) per normalized line of `min_length`+ code points."""
    lines = docs.select(*key_columns(), _split_lines().alias("lines"))
    exploded_df = lines.select(
        *DOCUMENT_KEY, F.posexplode_outer("lines").alias("line_number", "line")
    )
    trimmed_line = F.btrim("line", F.lit(WHITE_SPACE))
    line_hash = F.unhex(F.md5(ascii_lower(trimmed_line))).alias("line_hash")
    return exploded_df.filter(F.length(trimmed_line) >= min_length).select(
        *DOCUMENT_KEY, "line_number", line_hash
    )


def _merge_runs(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two runs, preferring the newer count because counts are cumulative."""
    joined_df = older.join(
        newer.withColumnRenamed("documents", "newer").hint("merge"), "line_hash", "full"
    )
    return joined_df.select(
        "line_hash", F.coalesce("newer", "documents").alias("documents")
    )


class LineIndex:
    """A single-writer index of document counts per line hash, stored in a shared folder.

    Runs are bucketed and sorted by hash, so a sort-merge join shuffles only the new batch. Every `fanout` runs at
    one level are compacted into a single run at the next. The bucket count is fixed by the first batch: `buckets`,
    or the session's shuffle partition count. Counting stops once a hash reaches `min_documents`, so an index must
    not be reopened with a higher threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        fanout: int = 2,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("compaction needs a fanout of at least 2")
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self.is_frequent = F.col("documents") >= min_documents
        self.fanout = fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def runs(self) -> list[Run]:
        """Return the complete runs that have not been superseded by compaction, oldest first."""
        matches = filter(
            None,
            map(RUN_NAME.fullmatch, filesystem.list_names(self.spark, self.folder)),
        )
        all_runs = [
            Run(*map(int, match.groups()), f"{self.folder}/{match[0]}")
            for match in matches
        ]
        active_runs: list[Run] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            if (
                not active_runs or run.first > active_runs[-1].last
            ) and filesystem.exists(self.spark, f"{run.path}/{COMPLETION_MARKER}"):
                active_runs.append(run)
        return active_runs

    def superseded(self) -> list[str]:
        """Return the paths of compacted or incomplete runs, which a retention job may delete."""
        names = filter(
            RUN_NAME.fullmatch, filesystem.list_names(self.spark, self.folder)
        )
        return sorted(
            {f"{self.folder}/{name}" for name in names}
            - {run.path for run in self.runs()}
        )

    def add(self, hashes: DataFrame, batch_id: int) -> None:
        """Index the `line_hashes` of new documents. Batch ids increase from 0; adding a batch is idempotent."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            buckets = runs[0].buckets if runs else self.buckets
            counts = hashes.groupBy("line_hash").agg(
                F.count_distinct(*DOCUMENT_KEY).alias("added"), F.lit(0).alias("before")
            )
            counts = counts.repartition(buckets, "line_hash")
            for run_df in map(self._read, runs):
                infrequent_df = counts.join(
                    run_df.filter(self.is_frequent).hint("merge"),
                    "line_hash",
                    "left_anti",
                )
                counts = infrequent_df.join(
                    run_df.filter(~self.is_frequent).hint("merge"), "line_hash", "left"
                )
                counts = counts.select(
                    "line_hash",
                    "added",
                    F.greatest("before", "documents").alias("before"),
                )
            self._write(
                counts.selectExpr("line_hash", "before + added AS documents"),
                0,
                batch_id,
                batch_id,
                buckets,
            )
        self._compact()

    def frequent(self) -> DataFrame:
        """Return each `line_hash` whose document count has reached the threshold."""
        entries = self.spark.read.schema(RUN_SCHEMA).parquet(
            *(run.path for run in self.runs())
        )
        return entries.filter(self.is_frequent).select("line_hash")

    def strip(
        self, docs: DataFrame, hashes: DataFrame, dropped: str | None = None
    ) -> DataFrame:
        """Remove the currently frequent lines from `docs`, given their `line_hashes`. See `drop_frequent_lines`."""
        frequent_lines = join_lookup(hashes, self.frequent(), "line_hash", "left_semi")
        dropped_col = dropped or unique_column_name(docs, "dropped")
        annotations = materialize(
            frequent_lines.groupBy(*DOCUMENT_KEY).agg(
                F.sort_array(F.collect_set("line_number")).alias(dropped_col)
            )
        )
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(_split_lines()) - 1), dropped_col
        )
        # Bind the lines to a lambda variable via a one-element array, to avoid re-splitting the text for each line.
        cleaned_text = F.transform(
            F.array(_split_lines()),
            lambda lines: F.array_join(
                F.transform(keep_indices, lambda i: lines[i]), "\n"
            ),
        )
        text = F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
            cleaned_text[0]
        )
        cleaned_df = with_annotation(docs, annotations, dropped_col).withColumns(
            {"text": text, dropped_col: F.coalesce(dropped_col, F.array())}
        )
        return cleaned_df if dropped else cleaned_df.drop(dropped_col)

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs()[-self.fanout :]) == self.fanout
            and latest_runs[0].level == latest_runs[-1].level
        ):
            level, first_batch, _, buckets, _ = latest_runs[0]
            merged_df = reduce(_merge_runs, map(self._read, latest_runs)).repartition(
                buckets, "line_hash"
            )
            self._write(
                merged_df, level + 1, first_batch, latest_runs[-1].last, buckets
            )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for an external table and drop it on exit. Spark only supports bucketing through its catalog."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(
        self,
        counts: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        buckets: int,
    ) -> None:
        path = f"{self.folder}/level-{level}-batches-{first_batch}-{last_batch}-buckets-{buckets}-{uuid.uuid4().hex}"
        with self._table_name() as name:
            counts.write.bucketBy(buckets, "line_hash").sortBy("line_hash").saveAsTable(
                name, "parquet", path=path
            )
        filesystem.write_text(self.spark, f"{path}/{COMPLETION_MARKER}", "")

    def _read(self, run: Run) -> DataFrame:
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
                f"INTO {run.buckets} BUCKETS LOCATION {sql_literal(run.path)}"
            )
            return self.spark.table(name)


def drop_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    batches: int = 3,
    dropped: str | None = None,
) -> DataFrame:
    """Remove lines whose normalized form occurs in at least `min_documents` documents.

    The whole corpus is loaded into a new `LineIndex` in `batches` batches before filtering, so a frequent line's first
    occurrences are removed too and the batch count does not affect the result. Normalized lines shorter than
    `min_length` are kept. `dropped` optionally names a column for the removed line numbers; others are unchanged.

    Every row is returned. Null text stays null, and a text with all its lines removed becomes empty. Rows with
    the same id (including null) and the same text count as one document.
    """
    batch_expr = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(batches)).cast("int")
    hashes = materialize(
        line_hashes(docs, min_length).withColumn("batch", batch_expr), ["batch"]
    )
    index = LineIndex(
        docs.sparkSession, create_scratch_folder(docs.sparkSession), min_documents
    )
    for batch_id in range(batches):
        index.add(hashes.filter(F.col("batch") == batch_id), batch_id)
    cleaned_df = index.strip(docs, hashes, dropped)
    release(hashes)
    return cleaned_df
