"""Block-max WAND for a batch of queries over one shard, vectorized with arrays instead of cursors.

Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011): a document is scored only if the upper
bounds of its terms reach the threshold, the k-th best score so far. Short posting lists are read in full, so their
bounds are exact. Long lists are bounded by the maximum score in the document's block, and are probed only for pivots,
the documents whose bound reaches the threshold. Pivots are scored in descending order of their bounds, in rounds of
increasing size, and each round raises the threshold for the remaining pivots.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm import arrays

# Scores are fixed-point integers in millionths, so doubles store and sum them exactly, in any order.
SCORE_SCALE = 10**6

BLOCK_SIZE = 16
QUERIES_PER_PASS = 32
POSTINGS_PER_PASS = 2**15
MAX_BLOCKS_PER_ROUND = 256

# A posting list is long if it fills a block and covers at least this fraction of a shard's documents.
LONG_LIST_SHARE = 1 / 6


class PostingLists(NamedTuple):
    """An inverted index over texts with the given `ids` and `lengths`.

    `terms` is sorted ascending, and `frequencies` holds the number of postings per term. Each posting is a row index in
    `rows` and a term frequency in `counts`.
    """

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def _pack_postings(rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Pack each (row, score) pair into an eight-byte posting."""
    postings = np.empty(2 * len(rows), np.uint32)
    postings[::2], postings[1::2] = rows, scores
    return postings.view(np.uint64)


def _unpack_postings(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    postings = np.frombuffer(packed, np.uint32)
    return postings[::2], postings[1::2]


class _ScoredShard:
    """A shard's BM25 scores: packed postings for short lists, and a dense matrix with block maxima for long lists."""

    def __init__(
        self,
        shard: PostingLists,
        idf: np.ndarray,
        k1: float,
        b: float,
        mean_length: float,
    ):
        self.ids = shard.ids
        self.size = -(-len(shard.ids) // BLOCK_SIZE) * BLOCK_SIZE
        self.lists = np.full(len(shard.terms), b"", object)
        length_norms = k1 * (1 - b + b * shard.lengths / mean_length)
        bounds = arrays.lengths_to_offsets(shard.frequencies)
        for start, end in pairwise(
            [
                *bounds.searchsorted(range(0, bounds[-1], POSTINGS_PER_PASS)),
                len(shard.terms),
            ]
        ):
            rows, counts = (
                column[bounds[start] : bounds[end]]
                for column in (shard.rows, shard.counts)
            )
            weights = np.repeat(
                idf[start:end] * ((k1 + 1) * SCORE_SCALE), shard.frequencies[start:end]
            )
            postings = _pack_postings(
                rows, np.ceil(weights * counts / (counts + length_norms.take(rows)))
            )
            queried_terms = np.flatnonzero(idf[start:end])
            posting_lists = arrays.to_binary_array(
                postings, bounds[start : end + 1] - bounds[start]
            )
            self.lists[start + queried_terms] = posting_lists.take(
                queried_terms
            ).to_numpy(zero_copy_only=False)
        self.lists_per_sum = int(
            (2**32 - 1) // (idf.max() * (k1 + 1) * SCORE_SCALE + 1)
        )

        long_lists = np.flatnonzero(
            shard.frequencies >= max(BLOCK_SIZE, LONG_LIST_SHARE * len(shard.ids))
        )
        self.column_of = np.full(len(shard.terms), -1, np.int32)
        self.column_of[long_lists] = np.arange(len(long_lists))
        self.long_scores = np.zeros((self.size, len(long_lists)))
        for column, (rows, scores) in enumerate(
            map(_unpack_postings, self.lists[long_lists])
        ):
            self.long_scores[rows, column] = scores
        self.block_maxima = self.long_scores.reshape(
            self.size // BLOCK_SIZE, BLOCK_SIZE, len(long_lists)
        ).max(axis=1)

    def add_scores(self, list_indices: np.ndarray, totals: np.ndarray) -> None:
        """Add the scores from the given short lists to the per-row `totals`, in batches that cannot overflow uint32."""
        packed = self.lists.take(list_indices).tolist()
        for start in range(0, len(packed), self.lists_per_sum):
            subtotals = np.zeros(self.size, np.uint32)
            np.add.at(
                subtotals,
                *_unpack_postings(b"".join(packed[start : start + self.lists_per_sum])),
            )
            totals += subtotals


class QueryBatch:
    """A batch of queries, the `idf` of their terms, and each query's top `k` hits across the shards visited so far."""

    def __init__(self, queries: PostingLists, idf: np.ndarray, k: int):
        self.ids = queries.ids.copy()
        self.terms = queries.terms.copy()
        self.idf = idf
        self.k = k
        term_indices = np.repeat(
            np.arange(len(queries.terms), dtype=np.int32), queries.frequencies
        )
        self.asked = term_indices[np.argsort(queries.rows, kind="stable")]
        self.bounds = arrays.lengths_to_offsets(
            np.bincount(queries.rows, minlength=len(self.ids))
        )
        self.best_scores, self.best_ids = np.zeros((len(self.ids), k)), np.zeros(
            (len(self.ids), k), np.int64
        )
        self.scored = 0

    def visit(
        self, shard: PostingLists, k1: float, b: float, mean_length: float
    ) -> None:
        if not len(shard.terms):
            return
        positions = shard.terms.searchsorted(self.terms)
        in_shard = shard.terms.take(positions, mode="clip") == self.terms
        idf = np.zeros(len(shard.terms))
        idf[positions[in_shard]] = self.idf[in_shard]
        scored_shard = _ScoredShard(shard, idf, k1, b, mean_length)
        list_by_term = np.where(in_shard, positions, -1).astype(np.int32)
        for start in range(0, len(self.ids), QUERIES_PER_PASS):
            bounds = self.bounds[start : start + QUERIES_PER_PASS + 1]
            list_indices = list_by_term.take(self.asked[bounds[0] : bounds[-1]])
            query_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            self._search(
                scored_shard,
                slice(start, start + len(bounds) - 1),
                query_indices[list_indices >= 0],
                list_indices[list_indices >= 0],
            )

    def hits(self) -> pa.RecordBatch:
        queries, ranks = np.nonzero(self.best_scores)
        doc_ids = self.best_ids[queries, ranks]
        scores = self.best_scores[queries, ranks].astype(np.int64)
        return pa.record_batch(
            {"query_id": self.ids[queries], "doc_id": doc_ids, "units": scores}
        )

    def _search(
        self,
        shard: _ScoredShard,
        query_slice: slice,
        query_indices: np.ndarray,
        list_indices: np.ndarray,
    ) -> None:
        """Search the shard for the queries in `query_slice` and update their top-k hits.

        `query_indices` (ascending, relative to the slice) gives the query for each posting list in `list_indices`.
        """
        n_queries = query_slice.stop - query_slice.start
        columns = shard.column_of.take(list_indices)
        is_long = columns >= 0
        long_term_mask = np.zeros((n_queries, shard.long_scores.shape[1]))
        long_term_mask[query_indices[is_long], columns[is_long]] = 1
        short_lists = np.split(
            list_indices[~is_long],
            query_indices[~is_long].searchsorted(np.arange(1, n_queries)),
        )
        partial_scores = np.zeros((n_queries, shard.size))
        for query_lists, totals in zip(short_lists, partial_scores):
            shard.add_scores(query_lists, totals)

        thresholds = np.maximum(self.best_scores[query_slice, -1], 1)
        if shard.size >= self.k and (needs_threshold := thresholds == 1).any():
            thresholds[needs_threshold] = np.maximum(
                np.partition(partial_scores[needs_threshold], -self.k)[:, -self.k], 1
            )
        long_bounds = long_term_mask @ shard.block_maxima.T
        is_pivot = (
            partial_scores.reshape(n_queries, -1, BLOCK_SIZE)
            >= (thresholds[:, None] - long_bounds)[:, :, None]
        )
        queries, rows = np.divmod(np.flatnonzero(is_pivot), shard.size)
        upper_bounds = (
            partial_scores[queries, rows] + long_bounds[queries, rows // BLOCK_SIZE]
        )
        order = np.argsort(queries - upper_bounds / (upper_bounds.max(initial=0) + 1))
        queries = queries[order]
        rows = rows[order]
        upper_bounds = upper_bounds[order]
        round_size = self.k
        while len(queries):
            round_size = min(2 * round_size, MAX_BLOCKS_PER_ROUND)
            in_round = arrays.index_in_run(queries) < round_size
            pivot_queries = queries[in_round]
            pivots = rows[in_round]
            scores = partial_scores[pivot_queries, pivots] + np.einsum(
                "ij,ij->i", long_term_mask[pivot_queries], shard.long_scores[pivots]
            )
            self.scored += len(scores)
            meets_threshold = scores >= thresholds[pivot_queries]
            self._keep_best(
                query_slice,
                pivot_queries[meets_threshold],
                shard.ids[pivots[meets_threshold]],
                scores[meets_threshold],
            )
            thresholds = np.maximum(thresholds, self.best_scores[query_slice, -1])
            is_pending = ~in_round & (upper_bounds >= thresholds[queries])
            queries = queries[is_pending]
            rows = rows[is_pending]
            upper_bounds = upper_bounds[is_pending]

    def _keep_best(
        self,
        query_slice: slice,
        queries: np.ndarray,
        doc_ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        updated_queries = query_slice.start + queries[arrays.is_run_start(queries)]
        queries = np.append(
            np.repeat(updated_queries, self.k), query_slice.start + queries
        )
        doc_ids = np.append(self.best_ids[updated_queries], doc_ids)
        scores = np.append(self.best_scores[updated_queries], scores)
        order = np.lexsort((doc_ids, -scores, queries))
        top_k = order[arrays.index_in_run(queries[order]) < self.k].reshape(-1, self.k)
        self.best_ids[updated_queries], self.best_scores[updated_queries] = (
            doc_ids[top_k],
            scores[top_k],
        )
