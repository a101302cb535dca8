"""Parallelize fan-out operations, where a few input rows generate a lot of work."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_BLOCK = 10_000


def spread(rows: DataFrame) -> DataFrame:
    """Repartition round-robin. The partition count is fixed because the rows take far more work than their size suggests."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def replicate_rows(
    rows: DataFrame, count_expr: str, index_col: str, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Replicate each row `count_expr` times, numbering the copies from 1 in `index_col`.

    `count_expr` is a SQL expression and must be positive. Large counts are split into blocks across tasks.
    """
    blocks_df = spread(
        rows.withColumn(
            "_first", F.expr(f"explode(sequence(1, {count_expr}, {block}))")
        )
    )
    copy_index = F.expr(
        f"explode(sequence(_first, least(_first + {block - 1}, {count_expr})))"
    )
    return blocks_df.withColumn(index_col, copy_index).drop("_first")
