"""Running totals, ranks and lags over window partitions too large for one task.

A regular window sends all rows of a key, or of the whole table, to one task. Here the rows are
range-partitioned into slices of roughly equal size. Each slice is processed independently, and only its boundary
rows are combined across slices. The result does not depend on the slice boundaries, so retries are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup

SLICE_COL = "_slice"


def with_range_slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Range-partition the rows and add their slice id. Call this first to reuse the slices across steps with the same order."""
    if SLICE_COL in df.columns:
        return df
    return df.repartitionByRange(*keys, *order).withColumn(
        SLICE_COL, F.spark_partition_id()
    )


def _boundary_window(keys: Sequence[str], is_boundary: Column) -> WindowSpec:
    """Return a window that puts a key's boundary rows in one partition and partitions its other rows by slice."""
    return Window.partitionBy(*keys, F.when(~is_boundary, F.col(SLICE_COL)))


def with_running_total(
    df: DataFrame,
    amount_col: str,
    output_col: str,
    order: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with the cumulative sum of `amount_col` per key, including the current row.

    `order` must have no ties within a key, and `amount_col` must not contain nulls.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COL)
    ordered_window = slice_window.orderBy(*order)
    is_last_in_slice = F.col("_closes")
    prior_slices_window = (
        _boundary_window(keys, is_last_in_slice)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_range_slice(df, keys, order)
        .withColumns(
            {
                output_col: F.sum(amount_col).over(
                    ordered_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "_closes": F.lead(SLICE_COL).over(ordered_window).isNull(),
            }
        )
        .withColumn(
            "_carried",
            F.sum(F.when(is_last_in_slice, F.col(output_col))).over(
                prior_slices_window
            ),
        )
        .withColumn(
            output_col,
            F.col(output_col)
            + F.coalesce(F.max("_carried").over(slice_window), F.lit(0)),
        )
        .select(*df.columns, output_col)
    )


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Add `output_col` with the 1-based row number per key. `order` must have no ties within a key."""
    return with_running_total(
        df.withColumn("_one", F.lit(1)), "_one", output_col, order, keys
    ).drop("_one")


def with_previous_row(
    df: DataFrame,
    columns: Sequence[str],
    output_col: str,
    order: Sequence[Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` with a struct of `columns` from the key's previous row, or null for its first row.

    `order` must have no ties within a key.
    """
    ordered_window = Window.partitionBy(*keys, SLICE_COL).orderBy(*order)
    previous_row = F.lag(F.struct(*columns))
    cross_slice_window = _boundary_window(
        keys, F.col(output_col).isNull() | F.col("_closes")
    ).orderBy(*order)
    return (
        with_range_slice(df, keys, order)
        .withColumns(
            {
                output_col: previous_row.over(ordered_window),
                "_closes": F.lead(SLICE_COL).over(ordered_window).isNull(),
            }
        )
        .withColumn(
            output_col, F.coalesce(output_col, previous_row.over(cross_slice_window))
        )
        .select(*df.columns, output_col)
    )


def with_count_before(
    df: DataFrame,
    value_col: str,
    output_col: str,
    *,
    descending: bool = False,
    among: DataFrame | None = None
) -> DataFrame:
    """Add `output_col` with the number of rows whose `value_col` is strictly smaller (or greater, if `descending`).

    Rows are counted in `among`, which defaults to `df` and must contain every `value_col` value in `df`.
    Counts are pre-aggregated by value, so large groups of ties add no extra cost.
    """
    value_counts_df = (
        (df if among is None else among)
        .groupBy(value_col)
        .agg(F.count("*").alias("_tied"))
    )
    cumulative_df = with_running_total(
        value_counts_df,
        "_tied",
        output_col,
        [F.desc(value_col) if descending else F.asc(value_col)],
    )
    preceding_counts_df = cumulative_df.select(
        value_col, (F.col(output_col) - F.col("_tied")).alias(output_col)
    )
    return join_lookup(df, preceding_counts_df, value_col, null_safe=True)
