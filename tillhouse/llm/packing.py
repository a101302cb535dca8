"""Pack document pieces into training sequences using best-fit bin packing in bulk-synchronous steps.

Each step range-sorts the unassigned pieces together with the gaps (free space) of open sequences, largest first.
They are then matched like parentheses: a gap opens, and a piece closes the most recent open gap, which is the smallest
it fits. If pieces compete for a gap, the first by rank takes it and the next takes the following gap. Each range's
starting depth is precomputed, so all ranges are processed in parallel and pieces are matched to gaps by depth.

The largest unmatched pieces open new sequences. The gaps are then updated and the step repeats. The number of steps
depends on the distribution of lengths and is nearly independent of the number of pieces.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import unique_column_name
from tillhouse.operators.joins import union_all
from tillhouse.sources.scratch import create_literal_df, materialize, release

# Pieces and gaps are items (size, is_piece, rank, id). A range is one bucket (`lot`) of items of the same size and kind.
RANGE_KEY = ["size", "is_piece", "lot"]
RANK_BITS = 31
MIN_ITEMS_PER_BUCKET = 256


def _hash_rank_expr(*columns: str) -> str:
    return f"pmod(xxhash64({', '.join(columns)}), {2**RANK_BITS}) AS rank"


def _assign_ranges(items: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Return the items with their bucket (`lot`) and the row count of each range. Skewed sizes are bucketed by rank.

    Regardless of the item count, there are at most two ranges per size plus about one per shuffle partition.
    """

    def bucket_and_count(bucket_expr: str) -> tuple[DataFrame, list[Row]]:
        bucketed = items.withColumn("lot", F.expr(bucket_expr))
        return bucketed, bucketed.groupBy(*RANGE_KEY).count().collect()

    unsplit_items, ranges = bucket_and_count("0L")
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = max(
        MIN_ITEMS_PER_BUCKET, sum(count for *_, count in ranges) // num_partitions
    )
    buckets_by_size = {
        size: -(-count // bucket_size)
        for size, _, _, count in sorted(ranges, key=lambda row: row[-1])
        if count > bucket_size
    }
    if not buckets_by_size:
        return unsplit_items, ranges
    entries = ", ".join(f"{size}L, {count}" for size, count in buckets_by_size.items())
    return bucket_and_count(
        f"shiftright(rank * coalesce(map({entries})[size], 1), {RANK_BITS})"
    )


class _StepPlan:
    """Parameters for the tasks of one packing step, precomputed from the row counts of its ranges."""

    def __init__(self, ranges: Sequence[Row], capacity: int):
        piece_sizes = {size for size, is_piece, *_ in ranges if is_piece}
        max_size = max(piece_sizes)
        min_size = min(piece_sizes)
        self.per_sequence = capacity // max_size

        # A gap has one slot for each piece that is guaranteed to fit, with a minimum of one.
        self.starts, depth, end_depth_by_size = [], 0, {}
        for size, is_piece, bucket, count in sorted(
            ranges, key=lambda row: (-row[0], *row[1:])
        ):
            if size >= min_size:
                slots = -1 if is_piece else max(1, size // max_size)
                self.starts.append((size, is_piece, bucket, slots, depth))
                depth += slots * count
            if is_piece:
                end_depth_by_size[size] = depth
        self.deepest = min(end_depth_by_size.values()) + 1

        # Open new sequences up to a lower bound on the number needed for unmatched pieces close to the largest size.
        unmatched_counts, min_depth = Counter(), 0
        for size, depth in end_depth_by_size.items():
            if depth < min_depth and capacity // size <= self.per_sequence * 3 // 2:
                unmatched_counts[size], min_depth = min_depth - depth, depth
        count_bound = -(
            min_depth // (capacity // min(unmatched_counts, default=capacity))
        )
        token_bound = -(
            -sum(size * count for size, count in unmatched_counts.items()) // capacity
        )
        self.new_sequences = max(count_bound, token_bound)


def _match_pieces_to_gaps(
    items: DataFrame, plan: _StepPlan, first_sequence_id: int
) -> DataFrame:
    """Add `sequence_id` to gaps and assigned pieces, and flag the first piece of each new sequence with `opens`."""
    schema = "size bigint, is_piece boolean, lot bigint, places bigint, start bigint"
    range_starts = F.broadcast(
        create_literal_df(items.sparkSession, plan.starts, schema)
    )
    depth = F.col("start") + F.col("places") * F.row_number().over(
        Window.partitionBy(*RANGE_KEY).orderBy("rank", "id")
    )
    # Always emit a gap's top slot, but emit lower slots only at depths that some piece reaches.
    gap_levels = (
        f"sequence(least(depth, greatest(depth - places + 1, {plan.deepest}L)), depth)"
    )
    # Within a level, gaps and pieces alternate, with at most one of each per size. An unmatched piece is the first
    # row of its level, and unmatched pieces occupy levels 0, -1, -2 and so on.
    gap_id = F.lag("id").over(
        Window.partitionBy("level").orderBy(F.desc("size"), "is_piece")
    )
    in_new_sequence = F.expr(
        f"is_piece AND gap IS NULL AND -level < {plan.new_sequences * plan.per_sequence}L"
    )
    new_sequence_id = F.when(
        in_new_sequence,
        F.expr(f"{first_sequence_id}L + -level div {plan.per_sequence}"),
    )
    return (
        items.join(range_starts, RANGE_KEY)
        .withColumn("depth", depth)
        .withColumn(
            "level", F.expr(f"explode(if(is_piece, array(depth + 1), {gap_levels}))")
        )
        .withColumn("gap", gap_id)
        .filter("is_piece OR level = depth")
        .withColumn(
            "sequence_id",
            F.when(F.col("is_piece"), F.coalesce("gap", new_sequence_id)).otherwise(
                F.col("id")
            ),
        )
        .withColumn(
            "opens", in_new_sequence & (F.col("level") % plan.per_sequence == 0)
        )
        .select("size", "is_piece", "rank", "id", "sequence_id", "opens")
    )


def _remaining_items(step_result: DataFrame, capacity: int) -> DataFrame:
    """Return the remaining gaps and the pieces that are still unassigned."""
    gap_delta = F.expr(f"if(is_piece, if(opens, {capacity}, 0) - size, size)")
    gaps = (
        step_result.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(F.sum(gap_delta).alias("size"))
    )
    gaps = gaps.filter("size > 0").selectExpr(
        "size", "false AS is_piece", _hash_rank_expr("sequence_id"), "sequence_id AS id"
    )
    return gaps.union(step_result.filter("sequence_id IS NULL").select(*gaps.columns))


def _assign_sequences(items: DataFrame, capacity: int) -> DataFrame:
    """Return (id, sequence_id, offset) for each item. The input must contain only pieces."""
    step_results, num_sequences = [], 0
    while True:
        items, ranges = _assign_ranges(items)
        if not any(row.is_piece for row in ranges):
            break
        plan = _StepPlan(ranges, capacity)
        step_results.append(
            materialize(_match_pieces_to_gaps(items, plan, num_sequences))
        )
        items = _remaining_items(step_results[-1], capacity)
        num_sequences = num_sequences + plan.new_sequences
    if not step_results:
        return create_literal_df(
            items.sparkSession, [], "id bigint, sequence_id bigint, offset bigint"
        )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "rank", "id"
    )
    offset = (F.sum("size").over(sequence_window) - F.col("size")).alias("offset")
    assigned_pieces = union_all(step_results).filter(
        "is_piece AND sequence_id IS NOT NULL"
    )
    assignments = materialize(assigned_pieces.select("id", "sequence_id", offset))
    release(*step_results)
    return assignments


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each (doc_id, piece, length) row a `sequence_id` and a contiguous `offset` within it, both zero-based.

    Each sequence holds at most `capacity` tokens. Ties in length are broken by a hash of doc_id and piece, so the
    result does not depend on partitioning. Rows with null ids and duplicate rows are packed normally. Rows whose
    length is null, below 1 or above the capacity get nulls in both columns. Other columns are unchanged.
    """
    id_column = unique_column_name(pieces, "id")
    with_ids = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            id_column, F.monotonically_increasing_id()
        )
    )
    items = with_ids.filter(F.col("length").between(1, capacity)).selectExpr(
        "bigint(length) AS size",
        "true AS is_piece",
        _hash_rank_expr("doc_id", "piece"),
        f"{id_column} AS id",
    )
    return with_ids.join(
        _assign_sequences(items, capacity).withColumnRenamed("id", id_column),
        id_column,
        "left",
    ).drop(id_column)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `token_pieces` into training rows: sequence_id, `ids`, and per-piece `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
