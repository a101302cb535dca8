"""Recommend the products most often bought by customers with the same favourite category.

An audience is the set of customers who share a favourite category. Its preferences are estimated per product,
because some products are equally popular with everyone, while others sell mainly to customers who prefer their category.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import top_n_per_key
from tillhouse.operators.fanout import replicate_rows
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.operators.sequences import with_row_number
from tillhouse.plans.gold import Star
from tillhouse.sources.scratch import materialize

# Smoothing prior: each audience starts with this many purchases, distributed by overall product popularity.
PRIOR_PURCHASES = 2000
PURCHASE_KEY = ("customer_key", "product_key")

# Every customer needs the top ranks; only those who have bought very many products need ranks beyond this threshold.
TOP_PLACES = 500


def _rank_products(products: DataFrame, *partition_cols: str) -> DataFrame:
    return materialize(
        with_row_number(
            products, "place", [F.desc("score"), F.asc("product_key")], partition_cols
        )
    )


def _category_preferences(purchases: DataFrame) -> DataFrame:
    """Return each customer's product count (`owned`), `favourite` and `runner_up` categories, and their weight gap (`lead`)."""
    aggregations = [F.sum("weight").alias("weight"), F.count("*").alias("owned")]
    category_totals = materialize(
        purchases.groupBy("customer_key", "categoria").agg(*aggregations)
    )
    top_categories = top_n_per_key(
        category_totals, ["customer_key"], ["weight DESC", "categoria"], 2, "place"
    )
    preferences = top_categories.groupBy("customer_key").agg(
        F.min_by("categoria", "place").alias("favourite"),
        F.max_by("categoria", "place").alias("runner_up"),
        F.expr("sum(if(place = 1, weight, -weight))").alias("lead"),
    )
    return preferences.join(
        category_totals.groupBy("customer_key").agg(F.sum("owned").alias("owned")),
        "customer_key",
    )


def _audience_scores(purchases: DataFrame, preferences: DataFrame) -> DataFrame:
    """Score each product as its prior plus its buyer count, for each audience that bought it.

    Attribution is leave-one-out: a purchase counts toward the audience its buyer would belong to without it.
    Otherwise every product's score would be biased toward the audience of its own category.
    """
    audience = F.expr(
        "if(categoria <=> favourite AND weight > lead, runner_up, favourite) AS audience"
    )
    eligible_purchases = join_lookup(
        purchases, preferences.filter("owned > 1").hint("merge"), "customer_key"
    )
    return eligible_purchases.groupBy(audience, "product_key").agg(
        (F.max("score") + F.count("*")).alias("score")
    )


def _lookup_products_by_rank(
    ranks: DataFrame, ranking: DataFrame, *partition_cols: str
) -> DataFrame:
    """Look up the product and score in `ranking` for each row of `ranks`. Out-of-range ranks get nulls.

    Spark underestimates `ranks` as the size of the customer rows it was exploded from, so left joins are used to stop
    it being broadcast. The top of the ranking is materialized separately, so that Spark sees it is small enough to
    broadcast and most rows of `ranks` avoid a shuffle.
    """
    join_keys = ["place", *partition_cols]
    is_top = F.col("place") <= TOP_PLACES
    ranking = ranking.select(*join_keys, "product_key", "score")
    top_matches = join_lookup(
        ranks.filter(is_top),
        materialize(ranking.filter(is_top)),
        join_keys,
        "left",
        null_safe=True,
    )
    return top_matches.union(
        join_lookup(
            ranks.filter(~is_top),
            ranking.hint("merge"),
            join_keys,
            "left",
            null_safe=True,
        )
    )


def recommend_products(star: Star, cut: date, count: int = 10) -> DataFrame:
    """Return the top `count` unpurchased products per customer, using only sales before the cutoff date `cut`.

    Customers and products with no sales before `cut` are excluded.

    The result is exact without scoring every customer against the whole catalogue. A product that an audience
    has not bought keeps its prior score, so for a customer who bought n products, the best unpurchased ones
    are among the top n + `count` of the audience ranking and of the overall ranking.
    """
    purchases = materialize(
        star.sales.filter(F.col("fecha_pedido") < cut).select(*PURCHASE_KEY).distinct()
    )
    prior = (F.count("*") * (PRIOR_PURCHASES / max(purchases.count(), 1))).alias(
        "score"
    )
    overall_ranking = _rank_products(
        star.with_product(purchases.groupBy("product_key").agg(prior), ["categoria"])
    )
    # Down-weight best sellers, which reveal little about preferences. Integer weights keep sums independent of row order.
    weighted_purchases = join_lookup(
        purchases,
        overall_ranking.withColumn("weight", F.expr("ceil(log2(1 + place))")),
        "product_key",
    )
    preferences = materialize(_category_preferences(weighted_purchases))
    audience_rankings = _rank_products(
        _audience_scores(weighted_purchases, preferences), "audience"
    )

    customers = preferences.selectExpr("customer_key", "favourite AS audience", "owned")
    ranks = replicate_rows(customers, f"owned + {count}", "place")
    candidates = [
        _lookup_products_by_rank(ranks, overall_ranking),
        _lookup_products_by_rank(ranks, audience_rankings, "audience"),
    ]
    unpurchased = (
        union_all([*candidates, purchases.withColumn("is_owned", F.lit(True))])
        .groupBy(*PURCHASE_KEY)
        .agg(F.max("score").alias("puntaje"), F.max("is_owned").alias("is_owned"))
        .filter("is_owned IS NULL AND puntaje IS NOT NULL")
    )
    recommendations = top_n_per_key(
        unpurchased,
        ["customer_key"],
        ["puntaje DESC", "product_key"],
        count,
        "posicion",
    )
    return recommendations.select("customer_key", "posicion", "product_key", "puntaje")
