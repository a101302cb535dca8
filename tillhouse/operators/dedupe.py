"""Deterministic deduplication, within a batch and against previously processed rows.

`dropDuplicates` keeps an arbitrary row, so a retried task could change a result. These operators
use an explicit sort order. Spark applies the row number limit in each task before the shuffle,
so even a hot key with a third of all rows shuffles just one row per task.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import shift_timestamp
from tillhouse.operators.joins import join_lookup, prune_to_batch_keys, union_all
from tillhouse.sources.scratch import materialize, replace_materialized

# The largest per-key limit that Spark still applies before the shuffle.
MAX_ROWS_PER_PASS = 1000


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key by the SQL sort expressions in `order`, numbered from 1 in `rank_col`."""
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return rows.withColumn(rank_col, F.expr(row_number_expr)).filter(
        f"{rank_col} <= {n}"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorting by the `order` columns ascending with nulls last."""
    return top_n_per_key(
        rows, keys, [f"{column} ASC NULLS LAST" for column in order], 1, "_place"
    ).drop("_place")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, using the same ordering as `first_per_key`."""
    return top_n_per_key(
        rows, keys, [f"{column} DESC NULLS FIRST" for column in order], 1, "_place"
    ).drop("_place")


def deduplicate_against_history(
    rows: DataFrame, history_df: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key that is not already in the much larger `history_df`."""
    return first_per_key(rows, [key], order).join(
        prune_to_batch_keys(history_df.select(key), rows, key), key, "left_anti"
    )


def deduplicate_within_gap(
    rows: DataFrame,
    last_kept_df: DataFrame,
    key: str,
    order: Sequence[str],
    gap: timedelta,
    rows_per_pass: int = MAX_ROWS_PER_PASS,
) -> DataFrame:
    """Keep rows that occur more than `gap` after their key's last kept row. `order` must start with the timestamp column.

    `last_kept_df` holds the key and timestamp of the last row kept before this batch, for keys that have one. Few keys
    recur after the gap, so they are identified from timestamps alone and only their rows are processed sequentially.
    """
    timestamp_col = order[0]
    prior_cutoffs_df = last_kept_df.select(
        key, shift_timestamp(timestamp_col, gap).alias("_blocked_until")
    )

    def is_outside_gap(column: str) -> Column:
        return F.expr(f"({column} <= _blocked_until) IS NOT TRUE")

    first_rows_df = (
        first_per_key(rows, [key], order)
        .join(prior_cutoffs_df, key, "left")
        .filter(is_outside_gap(timestamp_col))
    )
    time_ranges_df = rows.groupBy(key).agg(
        F.min(timestamp_col).alias("_first"), F.max(timestamp_col).alias("_last")
    )
    cutoff = F.when(is_outside_gap("_first"), shift_timestamp("_first", gap)).otherwise(
        F.col("_blocked_until")
    )
    recurring_keys_df = (
        time_ranges_df.join(prior_cutoffs_df, key, "left")
        .withColumn("_until", cutoff)
        .filter("_last > _until")
    )
    remaining_df = (
        join_lookup(rows, materialize(recurring_keys_df.select(key, "_until")), key)
        .filter(f"{timestamp_col} > _until")
        .drop("_until")
    )
    deduplicated_df = _deduplicate_by_array_fold(
        first_per_key(remaining_df, [key, timestamp_col], order),
        key,
        timestamp_col,
        gap,
        rows_per_pass,
    )
    return first_rows_df.select(*rows.columns).unionByName(deduplicated_df)


def _deduplicate_by_array_fold(
    rows: DataFrame, key: str, timestamp_col: str, gap: timedelta, rows_per_pass: int
) -> DataFrame:
    """Apply the `deduplicate_within_gap` rule to rows that are unique by key and timestamp, with no prior state.

    Each decision depends on the last kept row, so a key's rows are collected into an array and folded. Each pass takes
    only the earliest `rows_per_pass` rows per key to bound the array size; the rare keys with more need extra passes.
    """

    def get_cutoff(kept_rows: Column) -> Column:
        return shift_timestamp(F.element_at(kept_rows, -1)[timestamp_col], gap)

    def append_if_outside_gap(acc: Column, row: Column) -> Column:
        return F.when(
            row[timestamp_col] > get_cutoff(acc), F.array_append(acc, row)
        ).otherwise(acc)

    row_struct = F.struct(timestamp_col, *rows.drop(key, timestamp_col).columns)
    result_dfs, pending_df = [], rows
    while True:
        earliest_df = top_n_per_key(
            pending_df, [key], [timestamp_col], rows_per_pass, "_place"
        )
        timelines_df = earliest_df.groupBy(key).agg(
            F.sort_array(F.collect_list(row_struct)).alias("timeline")
        )
        kept_rows = F.aggregate(
            "timeline", F.slice("timeline", 1, 1), append_if_outside_gap
        ).alias("chosen")
        folded_df = materialize(
            timelines_df.select(
                key,
                kept_rows,
                (F.size("timeline") == rows_per_pass).alias("unfinished"),
            )
        )
        result_dfs.append(folded_df.select(key, F.inline("chosen")))
        unfinished_keys_df = folded_df.filter("unfinished").select(
            key, get_cutoff(F.col("chosen")).alias("_until")
        )
        if unfinished_keys_df.isEmpty():
            return union_all(result_dfs)
        pending_df = replace_materialized(
            pending_df,
            join_lookup(pending_df, unfinished_keys_df, key)
            .filter(f"{timestamp_col} > _until")
            .drop("_until"),
        )
