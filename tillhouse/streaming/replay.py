"""Backfill a streaming table from stored Bronze history, one arrival-time period at a time."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame

from tillhouse.functions.dates import in_time_range
from tillhouse.model import ARRIVED_AT
from tillhouse.sources.tables import AppendTable


def split_into_periods(
    df: DataFrame, timestamp_col: str, boundaries: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Split `df` at the ascending `boundaries` into `len(boundaries) + 1` periods that cover all rows."""
    return (
        df.filter(in_time_range(timestamp_col, start, end))
        for start, end in pairwise([None, *boundaries, None])
    )


def replay(
    df: DataFrame, boundaries: Sequence[datetime], path: str
) -> Iterator[AppendTable]:
    """Append each period's rows unchanged to the table at `path`, yielding the table after each write."""
    table = AppendTable(df.sparkSession, path)
    for update_id, period_df in enumerate(
        split_into_periods(df, ARRIVED_AT, boundaries), start=1
    ):
        yield table.write(period_df, update_id)
