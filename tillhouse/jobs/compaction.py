"""Compact the small files produced by nightly appends."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import create_literal_df
from tillhouse.sources.tables import DATA_FILE_COL, AppendTable


def compact(
    table: AppendTable, period: Column, key: str, rows_per_file: int = 1_000_000
) -> int:
    """Compact the table by `period` and return the number of files replaced.

    A period with n rows gets at most 1 + n // `rows_per_file` files, none shared with another period. Periods that
    already meet this target are not rewritten. Files are sorted by the unique `key` to enable Parquet data skipping.
    No rows change, and the table's feed and streaming readers are unaffected.
    """
    table.finish_rewrite()
    period = F.coalesce(period.cast("string"), F.lit("none")).alias("period")
    # Safe to collect: one row per file and period, roughly what Spark keeps in memory to plan a scan.
    file_stats = (
        table.read_with_files().groupBy(DATA_FILE_COL, period).count().collect()
    )
    periods_per_file = Counter()
    files_per_period = Counter()
    rows_per_period = Counter()
    for file, name, row_count in file_stats:
        periods_per_file[file] += 1
        files_per_period[name] += 1
        rows_per_period[name] += row_count
    max_files = {
        name: 1 + row_count // rows_per_file
        for name, row_count in rows_per_period.items()
    }
    periods_to_compact = {
        name
        for file, name, _ in file_stats
        if periods_per_file[file] > 1 or files_per_period[name] > max_files[name]
    }
    files = sorted({file for file, name, _ in file_stats if name in periods_to_compact})

    def repartition_by_period(df: DataFrame) -> DataFrame:
        file_counts = create_literal_df(
            table.spark,
            [(name, max_files[name]) for name in periods_to_compact],
            "period string, files bigint",
        )
        with_file_counts = df.select("*", period).join(file_counts, "period")
        bucketed = with_file_counts.select(
            *df.columns, "period", F.pmod(F.xxhash64(key), "files").alias("part")
        )
        return bucketed.repartition("period", "part").sortWithinPartitions(
            *table.partition_by, "period", "part", key
        )

    if files:
        table.rewrite(files, repartition_by_period, split_by=["period", "part"])
    return len(files)
