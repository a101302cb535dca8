"""Mix sources according to target weights that vary during training. Uses only built-in Spark functions.

Training time runs from 0 to 1. A source's schedule lists its weight at evenly spaced knots, with linear interpolation
between them. The schedule's integral determines how many words the source supplies, and its shape determines when.
Each source's documents follow the same pseudo-random order in every epoch. A document's training position is the
time at which the cumulative demand for its source reaches the document's midpoint.

The implementation makes no assumptions about source cardinality or size skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import DOCUMENT_KEY, key_columns, word_count
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.sequences import with_row_number, with_running_total
from tillhouse.sources.scratch import materialize


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return (source, schedule), assigning schedules round-robin to sources in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), "turn", [F.asc_nulls_last("source")]
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return sources.select(
        "source", schedule_array[(F.col("turn") - 1) % len(schedules)].alias("schedule")
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return each source's `knots` (at least two weights), cumulative trapezoidal `areas` and mean `weight`."""
    clipped_weights = F.transform(
        "schedule", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    knots = F.when(
        F.size("schedule") == 1, F.concat(clipped_weights, clipped_weights)
    ).otherwise(clipped_weights)
    areas = F.expr(
        "aggregate(sequence(1, size(knots) - 1), array(0d), "
        "(so_far, knot) -> array_append(so_far, so_far[knot - 1] + (knots[knot - 1] + knots[knot]) / 2))"
    )
    # Cast to decimal so that sums of weights do not depend on task completion order.
    mean_weight = F.expr(
        "CAST(element_at(areas, -1) / (size(knots) - 1) AS decimal(28, 14))"
    )
    valid_schedules = schedules.filter(F.size("schedule") > 0).select(
        "source", knots.alias("knots")
    )
    return valid_schedules.withColumn("areas", areas).withColumn("weight", mean_weight)


def _words_per_weight(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> float:
    """Return the words allocated per unit of weight after redistributing the excess from sources at `max_epochs`.

    Each iteration divides the remaining budget among the uncapped sources. This is Newton's method on a concave
    function: the estimate increases monotonically and converges in a few iterations for any number of sources.
    """
    weight = F.zeroifnull("weight")
    size = F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = weight.cast("double") * words_per_weight >= size * float(max_epochs)
        totals = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = (
            float(total or 0) for total in totals.first()
        )
        remaining_budget = budget_share * total_words - max_epochs * capped_words
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_budget / uncapped_weight


def _inverse_cdf(fraction: Column) -> Column:
    """Return the time at which a source reaches `fraction` of its total demand, solving a quadratic between knots."""
    target_area = fraction * F.element_at("areas", -1)
    num_segments = F.size("knots") - 1
    knot = (
        F.least(
            F.size(F.filter("areas", lambda area: area <= target_area)), num_segments
        )
        - 1
    )
    start_weight = F.get("knots", knot)
    end_weight = F.get("knots", knot + 1)
    remaining_area = target_area - F.get("areas", knot)
    interpolated_weight = F.sqrt(
        F.greatest(
            start_weight * start_weight
            + 2 * (end_weight - start_weight) * remaining_area,
            F.lit(0.0),
        )
    )
    return (
        knot
        + F.coalesce(
            F.try_divide(2 * remaining_area, start_weight + interpolated_weight),
            F.lit(0.0),
        )
    ) / num_segments


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, doc_id, source, size, source_size, target and training `positions`.

    Sizes are in words. `schedules` has one (source, schedule) row per source. A budget of `budget_share` times the
    corpus size is allocated by weight, with each source capped at `max_epochs` times its own size. The words sampled
    from a source are within half a document of its target. The plan is deterministic for the same rows and seed.

    A null source is treated like any other. Sources without a schedule and documents without words are not sampled.
    Null and negative weights count as 0. Rows with a null id and duplicate rows count as separate documents.
    """
    doc_sizes = docs.select(
        *key_columns(), "doc_id", "source", word_count().alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("row", F.monotonically_increasing_id())
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        join_lookup(
            source_sizes,
            _integrate_schedules(schedules),
            "source",
            "left",
            null_safe=True,
        )
    )
    allocation = F.zeroifnull("weight").cast("double") * _words_per_weight(
        sources, budget_share, max_epochs
    )
    sources = sources.withColumn(
        "target", F.least(allocation, F.col("source_size") * float(max_epochs))
    )

    hashed_df = doc_sizes.withColumn("lot", F.xxhash64(F.lit(seed), *DOCUMENT_KEY))
    # The `row` tiebreaker does not affect the result, but lets duplicate rows be distributed across tasks.
    cumulative_df = with_running_total(
        hashed_df,
        "size",
        "reached",
        [F.asc("lot"), F.asc("doc_id"), F.asc("row")],
        ["source"],
    )
    midpoint = F.col("reached") - F.col("size") / 2
    epochs = F.sequence(
        F.lit(0), F.ceil((F.col("target") - midpoint) / F.col("source_size")) - 1
    )
    positions = F.transform(
        epochs,
        lambda epoch: _inverse_cdf(
            (epoch * F.col("source_size") + midpoint) / F.col("target")
        ),
    )
    is_sampled = (F.col("size") > 0) & (midpoint < F.col("target"))
    return join_lookup(cumulative_df, sources, "source", null_safe=True).select(
        *DOCUMENT_KEY,
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.when(is_sampled, positions).otherwise(F.array()).alias("positions"),
    )


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, position: str | None = None
) -> DataFrame:
    """Return each row of `docs` once per training position in `plan`, globally sorted by position.

    The schema is unchanged unless `position` names an output column for the training position.
    """
    join_keys = [*DOCUMENT_KEY, "source_hash"]
    source_hash = F.xxhash64("source").alias("source_hash")
    keyed_docs = docs.select(
        *key_columns(), source_hash, F.struct("*").alias("document")
    )
    positions_df = plan.select(
        *DOCUMENT_KEY, source_hash, F.explode("positions").alias("position")
    )
    sorted_df = (
        first_per_key(keyed_docs, join_keys, ["document.doc_id"])
        .join(positions_df, join_keys)
        .orderBy("position", *join_keys)
    )
    if position:
        sorted_df = sorted_df.withColumn(
            "document", F.col("document").withField(position, F.col("position"))
        )
    return sorted_df.select("document.*")
