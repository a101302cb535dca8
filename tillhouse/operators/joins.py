"""Joins whose cost does not depend on key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.sources.scratch import materialize, release, row_count

# At most 16 MB of 64-bit ids.
MAX_BROADCAST_KEYS = 2_000_000

# A batch's ids are covered by at most this many range predicates, which are pushed down to the Parquet scan.
MAX_KEY_RANGES = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one or a few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits the hot
    key's partition across tasks, but only if both sides are shuffled for this join alone: not if
    the table was just deduplicated by the join key, or the result is then grouped by it. The condition is
    therefore written in an equivalent form whose partitioning those steps cannot reuse. Consecutive
    lookups on the same key would still share a partitioning, so join their lookup tables first.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_keys = [f"_their_{key}" for key in join_keys]
    equality_op = "<=>" if null_safe else "="
    conditions = [
        f"{key} {equality_op} {lookup_key}"
        for key, lookup_key in zip(join_keys, lookup_keys)
    ]
    key_type = table.schema[join_keys[0]].dataType
    if isinstance(key_type, IntegralType):
        conditions[0] = f"~{join_keys[0]} {equality_op} ~{lookup_keys[0]}"
    elif key_type == rows.schema[join_keys[0]].dataType:
        conditions.append(f"hash({join_keys[0]}) = hash({lookup_keys[0]})")
    else:
        raise TypeError(f"{join_keys[0]} must have the same type on both sides")
    lookup_df = table.withColumnsRenamed(dict(zip(join_keys, lookup_keys)))
    return rows.join(lookup_df, F.expr(" AND ".join(conditions)), how).drop(
        *lookup_keys
    )


def _bitmap_position_exprs(key: str) -> tuple[str, str]:
    return f"shiftright(bigint({key}), 6) AS _word", f"int({key} & 63)"


def _build_key_bitmap(rows: DataFrame, key: str) -> DataFrame:
    """Encode integer keys as a sparse bitmap of 64-bit words, with the word index in `_word` and its mask in `_bits`."""
    word_expr, bit_expr = _bitmap_position_exprs(key)
    # Null keys set no bit. A null filter would be pushed down to the scan and stop other consumers of `rows` from reusing it.
    bits_df = rows.selectExpr(word_expr, f"shiftleft(1L, {bit_expr}) AS _bits").fillna(
        0, "_word"
    )
    return bits_df.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))


def _with_bitmap_flag(
    rows: DataFrame, words: DataFrame, key: str, name: str
) -> DataFrame:
    word_expr, bit_expr = _bitmap_position_exprs(key)
    joined_df = join_lookup(rows.selectExpr("*", word_expr), words, "_word", "left")
    return joined_df.withColumn(
        name, F.expr(f"if(getbit(_bits, {bit_expr}) = 1, true, NULL)")
    ).drop("_word", "_bits")


def _join_bitmap(
    rows: DataFrame, members_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join each row to the bitmap word containing its key. As in `join_lookup`, a hot key can be split across tasks."""
    join_condition = f"~shiftright(bigint({key}), 6) = ~_word AND getbit(_bits, {_bitmap_position_exprs(key)[1]}) = 1"
    return rows.join(
        _build_key_bitmap(members_df, key), F.expr(join_condition), how
    ).drop("_word")


def filter_by_membership(rows: DataFrame, members_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose integer key is in `members_df`. Unlike `KeyBitmap`, this materializes nothing and triggers no job.

    Spark decides to broadcast based on a table's size on disk, which is far smaller than the hash table of its ids in
    each task. The ids are therefore joined as a bitmap, in which up to 64 adjacent ids share one entry.
    """
    return _join_bitmap(rows, members_df, key, "left_semi")


def with_membership_flag(
    rows: DataFrame, members_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add the flag column `name`: true for rows that `filter_by_membership` keeps, otherwise null."""
    joined_df = _join_bitmap(rows, members_df, key, "left")
    return joined_df.withColumn(name, F.when(F.isnotnull("_bits"), True)).drop("_bits")


class KeyBitmap:
    """A materialized bitmap of a DataFrame's only column of integer keys, for membership tests on columns of the same name.

    Nearby ids share a word, so the bitmap is usually far smaller than the keys. If its row count is small enough, it is
    broadcast to avoid shuffling the tested rows; otherwise a regular sort-merge join is used.
    """

    def __init__(self, keys_df: DataFrame):
        [self.key] = keys_df.columns
        self._stored = materialize(_build_key_bitmap(keys_df, self.key))
        self._words = self._stored.hint(
            "broadcast" if row_count(self._stored) <= MAX_BROADCAST_KEYS else "merge"
        )

    def marked(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the flag column `name`: true if the row's key is in the bitmap, otherwise null."""
        return _with_bitmap_flag(rows, self._words, self.key, name)

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the bitmap."""
        return self.marked(rows, "_is_member").filter("_is_member").drop("_is_member")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the bitmap."""
        return (
            self.marked(rows, "_is_member")
            .filter("_is_member IS NULL")
            .drop("_is_member")
        )

    def release(self) -> None:
        release(self._stored)


def _compute_key_ranges(
    batch_df: DataFrame, key: str, median_key: int
) -> list[tuple[int, int]]:
    """Return inclusive (min, max) ranges that cover a batch's integer keys and exclude the widest gaps between them.

    Keys are first grouped into at most about a thousand log-scale buckets, which are narrow near `median_key` and
    widen with distance from it, so an outlier does not reduce precision for the other keys.
    """
    distance = F.col(key).cast("double") - float(median_key)
    bucket = F.signum(distance) * F.ceil(8 * F.log2(F.abs(distance) + 1))
    bucket_ranges = sorted(
        row[1:]
        for row in batch_df.dropna(subset=key)
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    gaps = nlargest(
        MAX_KEY_RANGES - 1,
        ((curr[0] - prev[1], prev[1]) for prev, curr in pairwise(bucket_ranges)),
    )
    bounds = sorted(
        bound for width, start in gaps if width > 1 for bound in (start, start + width)
    )
    return list(
        zip([bucket_ranges[0][0], *bounds[1::2]], [*bounds[::2], bucket_ranges[-1][1]])
    )


def prune_to_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Prune a stored history, without shuffling it, to a superset of the rows whose integer key is in the batch.

    Ids mostly increase over time, so filtering on the batch's key ranges lets Parquet skip most of the history,
    even if an old id is redelivered. If the batch's row count is small enough, its keys are also broadcast as a
    bitmap, which leaves only exact matches.
    """
    key_count, median_key = batch_df.agg(
        F.count(key), F.percentile_approx(key, 0.5, 100)
    ).first()
    if not key_count:
        return history_df.limit(0)
    key_ranges = _compute_key_ranges(batch_df, key, median_key)
    in_range_df = history_df.filter(
        " OR ".join(
            f"({key} >= {lower}L AND {key} <= {upper}L)" for lower, upper in key_ranges
        )
    )
    if key_count > MAX_BROADCAST_KEYS:
        return in_range_df
    return (
        _with_bitmap_flag(
            in_range_df, F.broadcast(_build_key_bitmap(batch_df, key)), key, "_is_new"
        )
        .filter("_is_new")
        .drop("_is_new")
    )


def join_as_of(
    days: DataFrame, versions_df: DataFrame, key: str, day: str
) -> DataFrame:
    """Join each row of `days` to its key's latest version dated on or before that day.

    The version columns are null if there is no match. Both sides must already have one row per key and day,
    so the number of calendar days bounds the work per key. No row is joined to every version.
    """
    value_cols = [column for column in versions_df.columns if column not in (key, day)]
    timeline_df = union_all(
        [days, versions_df.select(key, day, F.struct(*value_cols).alias("_version"))]
    )
    is_day_row = F.col("_version").isNull()
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(day, is_day_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled_df = timeline_df.withColumn(
        "_in_force", F.last("_version", ignorenulls=True).over(as_of_window)
    )
    return forward_filled_df.filter(is_day_row).select(*days.columns, "_in_force.*")
