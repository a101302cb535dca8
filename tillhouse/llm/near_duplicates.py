"""Group near-duplicate documents by the Jaccard similarity of their word shingles, using bottom-k sketches.

1. Hash all shingles with a single hash function and keep each document's k smallest values as its sketch. Documents
   with identical shingle sets are linked immediately and deduplicated to one representative.
2. Generate candidates from an inverted index of sketch values. Similar documents share enough values that each can
   omit its most frequent ones (prefix filtering), which keeps boilerplate out of the posting lists.
3. Posting lists with the same smallest doc_id form a candidate group, which is split into tiles of bounded size. Each
   task estimates a pair's similarity from the sketch of its union and verifies passing pairs on their full sets.
   Pairs that are already connected are skipped, and the task emits only a spanning forest.
4. Compare adjacent tiles first, which connects a very large group of near duplicates in linear time. Documents still
   outside the candidate group's largest component are then compared with every tile, so no edge is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import prefilter_annotated, utf8
from tillhouse.operators.dedupe import first_per_key, top_n_per_key
from tillhouse.operators.graphs import find_connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize, release, row_count

SKETCH_SCHEMA = "doc_id bigint, key_hash bigint, n_bytes bigint, n_shingles bigint, set_digest binary, sketch array<bigint>"

# Target bytes of text per tile. Tiles are also capped at roughly `TILE_DOCUMENTS` documents, however short they are.
TILE_BYTES = 2**21
TILE_DOCUMENTS = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose `words`-word shingles have a Jaccard similarity of at least `percent` %.

    The sketches miss such a pair with a probability below `miss_rate`. Larger sketches leave fewer pairs to verify.
    """

    words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-8

    @cached_property
    def least_overlap(self) -> int:
        """Minimum number of values a pair must share in a full union sketch, computed as a binomial quantile."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            comb(size, overlap)
            * threshold**overlap
            * (1 - threshold) ** (size - overlap)
            for overlap in range(size)
        )
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle is hashed as one."""
        words, offsets = arrays.words(texts, arrays.NOT_WHITE_SPACE)
        unique_hashes, indices = arrays.hash_strings(words)
        word_hashes = unique_hashes[indices]
        shingles = arrays.splitmix64(arrays.ngram_hashes(word_hashes, self.words))
        sets = []
        for start, end in pairwise(offsets.tolist()):
            if end - start >= self.words:
                doc_shingles = shingles[start : end - self.words + 1]
            else:
                doc_shingles = np.array(
                    (
                        [xxhash.xxh3_64_intdigest(word_hashes[start:end])]
                        if end > start
                        else []
                    ),
                    np.uint64,
                )
            doc_shingles = np.sort(doc_shingles.view(np.int64))
            sets.append(doc_shingles[arrays.is_run_start(doc_shingles)])
        return sets

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            sets = self.shingle_sets(batch["data"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key_hash": batch["key_hash"],
                    "n_bytes": np.diff(arrays.to_ragged_bytes(batch["data"])[1]),
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "set_digest": pa.array(
                        map(xxhash.xxh3_128_digest, sets), pa.binary()
                    ),
                    "sketch": pa.array(
                        [shingles[: self.sketch_size] for shingles in sets],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    def merge(self, sets: list[np.ndarray], components: np.ndarray) -> np.ndarray:
        """Merge the components of similar non-empty sets, labelling each result with its smallest component id."""
        components = components.copy()
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = arrays.lengths_to_offsets(sizes)
        columns = np.arange(self.sketch_size)
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        sketches = np.where(
            columns < sizes[:, None],
            codes.take(offsets[:-1, None] + columns, mode="clip"),
            len(values),
        )
        min_overlap = np.minimum(self.least_overlap, -(-self.percent * sizes // 100))
        rank_by_code = np.zeros(len(values) + 1, np.int32)
        for i in range(len(sets) - 1):
            candidates = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
            if not len(candidates):
                continue
            doc_codes = codes[offsets[i] : offsets[i + 1]]
            rank_by_code[doc_codes] = np.arange(1, len(doc_codes) + 1)
            ranks = rank_by_code[sketches[candidates]]
            is_shared = ranks > 0
            in_union_sketch = (
                ranks + columns - is_shared.cumsum(axis=1) < self.sketch_size
            )
            candidates = candidates[
                (is_shared & in_union_sketch).sum(axis=1)
                >= np.maximum(min_overlap[i], min_overlap[candidates])
            ]
            cumulative_hits = arrays.lengths_to_offsets(
                rank_by_code[
                    codes[arrays.concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                > 0
            )
            overlap = np.diff(
                cumulative_hits[arrays.lengths_to_offsets(sizes[candidates])]
            )
            matches = candidates[
                100 * overlap >= self.percent * (sizes[i] + sizes[candidates] - overlap)
            ]
            if len(matches):
                merged_ids = np.append(components[matches], components[i])
                components[np.isin(components, merged_ids)] = merged_ids.min()
            rank_by_code[doc_codes] = 0
        return components


def _find_candidate_groups(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (leader, doc_id) rows such that any two similar documents share a leader."""
    min_overlap = F.least(
        F.lit(similarity.least_overlap),
        F.ceil(F.col("n_shingles") * similarity.percent / 100),
    )
    postings = representatives.select(
        "doc_id",
        min_overlap.cast("int").alias("needed"),
        F.explode("sketch").alias("value"),
    )
    frequencies = (
        postings.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    )
    # Prefix filter: documents sharing `needed` values still match if each drops its first `needed - 1` in a global order.
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("length"), "value")
    shared_postings = join_lookup(postings, frequencies.hint("shuffle_hash"), "value")
    ranked = shared_postings.withColumn("rank", F.row_number().over(frequency_window))
    filtered = materialize(ranked.filter("rank >= needed").select("value", "doc_id"))
    leaders = filtered.groupBy("value").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return (
        join_lookup(filtered, leaders.filter("leader < last"), "value")
        .select("leader", "doc_id")
        .distinct()
    )


def _assign_tiles(members: DataFrame, group_keys: list[str]) -> DataFrame:
    """Add `tiles` (the group's total `load`, rounded up) and `tile` (each member's zero-based hash bucket)."""
    tile_counts = members.groupBy(*group_keys).agg(
        F.ceil(F.sum("load")).cast("long").alias("tiles")
    )
    return join_lookup(members, tile_counts, group_keys).withColumn(
        "tile", F.pmod(F.xxhash64("doc_id", "key_hash"), "tiles")
    )


def _adjacent_tile_cells(members: DataFrame) -> DataFrame:
    """Assign tiles n and n + 1 to cell n. This covers all pairs in candidate groups with at most two tiles."""
    cells = F.expr(
        "explode(sequence(greatest(tile - 1, 0), greatest(least(tile, tiles - 2), 0)))"
    )
    return members.withColumn("cell", cells).withColumn("component", F.col("doc_id"))


def _remaining_cells(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build cells that compare members outside a candidate group's largest component (its core) with the whole group."""
    labelled = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    labelled = materialize(
        labelled.selectExpr(
            "leader",
            "doc_id",
            "key_hash",
            "load",
            "coalesce(root, doc_id) AS component",
        )
    )
    largest = top_n_per_key(
        labelled.groupBy("leader", "component").count(),
        ["leader"],
        ["count DESC", "component"],
        1,
        "n",
    )
    with_core = join_lookup(
        labelled, largest.selectExpr("leader", "component AS core"), "leader"
    )
    tiled = materialize(
        _assign_tiles(
            with_core.withColumn("in_core", F.expr("component = core")),
            ["leader", "in_core"],
        )
    )
    tile_counts = tiled.groupBy("leader").agg(
        F.expr("max(if(in_core, 0, tiles)) AS outside"),
        F.expr("max(if(in_core, tiles, 0)) AS inside"),
    )
    return (
        join_lookup(tiled, tile_counts.filter("outside > 0"), "leader")
        .withColumn("tile", F.expr("tile + if(in_core, outside, 0)"))
        .withColumn(
            "partner",
            F.expr("explode(sequence(0, outside + if(in_core, 0, inside) - 1))"),
        )
        .filter("partner != tile")
        .withColumn(
            "cell",
            F.expr(
                "least(tile, partner) * (outside + inside) + greatest(tile, partner)"
            ),
        )
    )


def _verify_candidate_edges(
    docs: DataFrame, cells: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a spanning forest (node, root) of the verified edges between different components in each cell."""

    def verify_cell(cell: pa.Table) -> pa.Table:
        old_labels = cell["component"].to_numpy()
        new_labels = similarity.merge(
            similarity.shingle_sets(cell["data"].combine_chunks()), old_labels
        )
        nodes, first_indices = np.unique(
            old_labels[old_labels != new_labels], return_index=True
        )
        return pa.table(
            {"node": nodes, "root": new_labels[old_labels != new_labels][first_indices]}
        )

    join_keys = ["doc_id", "key_hash"]
    cells = materialize(cells.select("leader", "cell", *join_keys, "component"))
    texts = first_per_key(
        _select_text_bytes(prefilter_annotated(docs, cells)), join_keys, ["doc_id"]
    )
    cells_with_text = cells.join(texts, join_keys).select(
        "leader", "cell", "component", "data"
    )
    return cells_with_text.groupBy("leader", "cell").applyInArrow(
        verify_cell, "node bigint, root bigint"
    )


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("key_hash"),
        utf8().alias("data"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each row's doc_id, n_shingles, component_id (its component's smallest id) and kept (the ids are equal).

    Text is split on ASCII whitespace and A-Z is lowercased. Shingles are compared by their 64-bit hashes.
    Null texts and texts without words match nothing. Rows with a null id also match nothing; they are kept, with a
    null component_id. Rows with the same id belong to the same component. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = materialize(
        _select_text_bytes(docs).mapInArrow(similarity.sketch, SKETCH_SCHEMA)
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = materialize(
        first_per_key(valid_sketches, ["set_digest"], ["doc_id", "key_hash"])
    )
    exact_matches = join_lookup(
        valid_sketches,
        representatives.selectExpr("set_digest", "doc_id AS root"),
        "set_digest",
    )

    # Use exact decimals so that a retried task computes the same number of tiles.
    load = F.least(F.col("n_bytes") / tile_bytes + 1 / TILE_DOCUMENTS, F.lit(1)).cast(
        "decimal(7, 6)"
    )
    loads = representatives.select("doc_id", "key_hash", load.alias("load"))
    members = materialize(
        _assign_tiles(
            _find_candidate_groups(representatives, similarity).join(loads, "doc_id"),
            ["leader"],
        )
    )
    edges = _verify_candidate_edges(docs, _adjacent_tile_cells(members), similarity)
    roots = find_connected_components(
        edges.union(exact_matches.select("doc_id", "root"))
    )
    if not (large_groups := members.filter("tiles > 2")).isEmpty():
        extra_edges = materialize(
            _verify_candidate_edges(
                docs, _remaining_cells(large_groups, roots), similarity
            )
        )
        roots = (
            find_connected_components(roots.union(extra_edges))
            if row_count(extra_edges)
            else roots
        )
    release(representatives, members)
    return sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, plus all rows with a null id.

    If several rows share that id, keep the one whose text sorts first. Columns are unchanged.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("document")
    )
    deduplicated = first_per_key(keyed_docs, ["doc_id"], ["document.text"]).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return deduplicated.select("document.*").union(docs.filter("doc_id IS NULL"))
