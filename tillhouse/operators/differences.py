"""Compare two snapshots of a table row by row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_by_key(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return one row per unique key (`clave`) whose record differs, with both versions in the `before` and `after` structs.

    `cambio` is added, removed or changed; for a changed row, `columnas` lists the differing column names in sorted order.
    Comparisons are null-safe.
    """
    old_df, new_df = (
        df.select(
            F.col(key).cast("bigint").alias("clave"),
            F.struct(*before_df.columns).alias(struct_name),
        )
        for struct_name, df in (("before", before_df), ("after", after_df))
    )
    changed_columns = [
        F.when(~F.equal_null(f"before.{column}", f"after.{column}"), column)
        for column in sorted(before_df.columns)
    ]
    change_type = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("after"), "removed")
        .otherwise("changed")
    )
    return (
        old_df.join(new_df, "clave", "full")
        .filter("NOT (`before` <=> `after`)")
        .withColumns(
            {
                "cambio": change_type,
                "columnas": F.when(
                    change_type == "changed", F.concat_ws(",", *changed_columns)
                ),
            }
        )
    )
