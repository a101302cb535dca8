"""Frequent itemset mining with exact support counts. The input must be materialized, distinct (basket, item) rows."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import top_n_per_key
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.sources.scratch import (
    materialize,
    release,
    replace_materialized,
    row_count,
)

LARGE_BASKET_THRESHOLD = 32
MAX_DEFERRED_BASKETS = 8


def _count_pairs(
    entries_df: DataFrame, large_entries_df: DataFrame, tile_size: int
) -> DataFrame:
    """Count baskets per item pair (a, b). Baskets with many rows in `large_entries_df` are salted into tiles to limit skew."""
    tile_counts_df = large_entries_df.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiled_df = join_lookup(entries_df, tile_counts_df, "basket", "left").fillna(
        1, "tiles"
    )
    left_df = tiled_df.selectExpr(
        "basket", "pmod(hash(item), tiles) AS tile", "item AS a"
    )
    right_df = tiled_df.selectExpr(
        "basket", "explode(sequence(0, tiles - 1)) AS tile", "item AS b"
    )
    return (
        left_df.join(right_df, ["basket", "tile"])
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("baskets"))
    )


def find_frequent_pairs(
    entries_df: DataFrame, min_baskets: int, large: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return (a, b, baskets) for all item pairs a < b that co-occur in at least `min_baskets` baskets.

    Infrequent items are pruned, and baskets with more than `large` items are not expanded into all their
    pairs: each item defers its largest such baskets, fewer than `min_baskets` of them. A frequent pair is still
    generated from the smallest basket that contains it (the prefix filter of Chaudhuri et al., "A Primitive
    Operator for Similarity Joins in Data Cleaning", 2006). Deferred baskets are then only probed
    for candidate pairs, so a basket that holds the whole catalogue has linear cost.
    """
    frequent_items_df = (
        entries_df.groupBy("item")
        .count()
        .filter(f"count >= {min_baskets}")
        .select("item")
    )
    entries_df = join_lookup(entries_df, frequent_items_df, "item")
    large_baskets_df = entries_df.groupBy("basket").count().filter(f"count > {large}")
    large_entries_df = materialize(join_lookup(entries_df, large_baskets_df, "basket"))
    max_deferred = min(min_baskets - 1, MAX_DEFERRED_BASKETS)
    largest_per_item_df = top_n_per_key(
        large_entries_df, ["item"], ["count DESC", "basket"], max_deferred, "place"
    )
    deferred_df = materialize(largest_per_item_df.select("basket", "item"))

    def exclude_deferred(df: DataFrame) -> DataFrame:
        return df.join(deferred_df, ["basket", "item"], "left_anti")

    partial_counts_df = _count_pairs(
        exclude_deferred(entries_df), exclude_deferred(large_entries_df), large
    )
    candidates_df = materialize(
        partial_counts_df.filter(f"baskets + {max_deferred} >= {min_baskets}")
    )

    def probe_deferred(
        deferred_col: str, other_col: str, lookup_df: DataFrame
    ) -> DataFrame:
        deferred_pairs_df = join_lookup(
            candidates_df,
            deferred_df.withColumnRenamed("item", deferred_col),
            deferred_col,
        )
        matched_df = join_lookup(
            deferred_pairs_df,
            lookup_df.selectExpr("basket", f"item AS {other_col}"),
            ["basket", other_col],
            "left_semi",
        )
        return matched_df.selectExpr("a", "b", "1L AS baskets")

    counts_df = union_all(
        [
            candidates_df,
            probe_deferred("a", "b", large_entries_df),
            probe_deferred("b", "a", exclude_deferred(large_entries_df)),
        ]
    )
    return (
        counts_df.groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(f"baskets >= {min_baskets}")
    )


def find_frequent_itemsets(
    entries_df: DataFrame, min_baskets: int, large: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return (items, baskets) for all itemsets of two or more items in at least `min_baskets` baskets, with `items` ascending.

    Itemsets grow by one item per pass. For a basket of up to `large` items, each itemset carries its suffix in `rest`:
    the basket's later items that form a frequent pair with every member. Larger baskets are never collected into a
    single row; they are probed for items that form a frequent pair with the itemset's last item.
    """
    pairs_df = materialize(find_frequent_pairs(entries_df, min_baskets, large))
    paired_items_df = pairs_df.groupBy(F.col("a").alias("item")).agg(
        F.collect_list("b").alias("partners")
    )
    support_count = F.sum("baskets").alias("baskets")
    entries_df = join_lookup(
        entries_df,
        pairs_df.selectExpr("explode(array(a, b)) AS item").distinct(),
        "item",
    )
    large_baskets_df = materialize(
        entries_df.groupBy("basket").count().filter(f"count > {large}")
    )
    large_entries_df = join_lookup(entries_df, large_baskets_df, "basket", "left_semi")
    large_entries_df = (
        materialize(large_entries_df)
        if row_count(large_baskets_df)
        else large_entries_df.limit(0)
    )

    def extend_from_suffix(itemsets_df: DataFrame) -> DataFrame:
        exploded_df = itemsets_df.withColumn("item", F.explode("rest"))
        return exploded_df.withColumn("items", F.expr("array_append(items, item)"))

    def prune_suffixes(itemsets_df: DataFrame) -> DataFrame:
        pruned_df = join_lookup(itemsets_df, paired_items_df, "item").withColumn(
            "rest", F.array_intersect("rest", "partners")
        )
        return (
            pruned_df.filter("size(rest) > 0")
            .groupBy("items", "rest")
            .agg(support_count)
        )

    def extend_in_large_baskets(itemsets_df: DataFrame) -> DataFrame:
        candidates_df = join_lookup(
            itemsets_df.selectExpr("basket", "items", "item AS a"),
            pairs_df.selectExpr("a", "b AS item"),
            "a",
        )
        matched_df = join_lookup(
            candidates_df, large_entries_df, ["basket", "item"], "left_semi"
        )
        return matched_df.selectExpr(
            "basket", "array_append(items, item) AS items", "item", "1L AS baskets"
        )

    small_basket_groups = join_lookup(
        entries_df, large_baskets_df, "basket", "left_anti"
    ).groupBy("basket")
    small_baskets_df = small_basket_groups.agg(
        F.sort_array(F.collect_list("item")).alias("rest")
    ).filter("size(rest) > 2")
    empty_itemsets_df = small_baskets_df.selectExpr(
        "slice(rest, 1, 0) AS items", "rest", "1L AS baskets"
    )
    small_occurrences_df = small_checkpoint_df = extend_from_suffix(
        prune_suffixes(extend_from_suffix(empty_itemsets_df))
    )
    large_occurrences_df = large_checkpoint_df = extend_in_large_baskets(
        large_entries_df.withColumn("items", F.array("item"))
    )
    frequent_dfs = [pairs_df.selectExpr("array(a, b) AS items", "baskets")]
    for itemset_size in count(3):
        small_checkpoint_df = replace_materialized(
            small_checkpoint_df, prune_suffixes(small_occurrences_df)
        )
        large_checkpoint_df = (
            replace_materialized(
                large_checkpoint_df, extend_in_large_baskets(large_occurrences_df)
            )
            if row_count(large_baskets_df)
            else large_checkpoint_df
        )
        support_df = (
            union_all([extend_from_suffix(small_checkpoint_df), large_checkpoint_df])
            .groupBy("items")
            .agg(support_count)
        )
        frequent_dfs.append(materialize(support_df.filter(f"baskets >= {min_baskets}")))
        # A frequent itemset with one more item would need itemset_size + 1 frequent subsets of the current size.
        if row_count(frequent_dfs[-1]) <= itemset_size:
            break
        small_occurrences_df, large_occurrences_df = (
            join_lookup(df, frequent_dfs[-1].select("items"), "items")
            for df in (extend_from_suffix(small_checkpoint_df), large_checkpoint_df)
        )
    release(
        small_checkpoint_df, large_checkpoint_df, large_entries_df, large_baskets_df
    )
    return union_all(frequent_dfs)
