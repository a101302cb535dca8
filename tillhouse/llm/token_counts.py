"""Count tokens under a unigram tokenizer without materializing them.

A unigram tokenizer segments each pre-token into the pieces with the highest joint probability. The best score of a
prefix does not depend on what follows it, so the distinct pre-tokens of a batch are inserted into a trie, and the
Viterbi forward pass visits each shared prefix once. A pre-token's terminal node holds its token count, and a text's
count is the sum over its pre-tokens. Each task builds its own tries, so no shuffle is needed.

Pre-tokens are never truncated. The few that would form long, unshared trie paths run the same forward pass individually.
"""

from collections.abc import Iterator, Mapping
from functools import cached_property
from math import log
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm import arrays
from tillhouse.llm.documents import utf8

# SentencePiece's space marker.
SPACE_MARK = "▁"

# Beyond `ORDINARY_BYTES`, the trie only extends to depths reached by this many pre-tokens. Does not affect the counts.
MIN_TRIE_WIDTH = 32
ORDINARY_BYTES = 256

# Costs are integers so that ties are exact: millionths of a nat in the high bits, the token count in the low bits.
UNITS_PER_NAT = 10**6
COUNT_BITS = 16
NO_PIECE_COST = 2**61

# Penalty in nats, relative to the rarest piece, for each fallback byte of an out-of-vocabulary character.
FALLBACK_PENALTY = 10


class Vocabulary:
    """A byte trie of pieces and their log probabilities. Every single byte is available as a fallback piece."""

    def __init__(self, log_probabilities: Mapping[str, float]):
        self.log_probabilities = dict(log_probabilities)
        fallback = min(log_probabilities.values(), default=0) - FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback for byte in range(256)}
        pieces |= {
            piece.encode(): score for piece, score in log_probabilities.items() if piece
        }
        # States are numbered by length, then by bytes, so the n-th edge in sorted order leads to state n + 1.
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)},
            key=lambda p: (len(p), p),
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        self.edges = np.array(
            [state_by_prefix[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.costs = np.full(len(prefixes), NO_PIECE_COST)
        for piece, score in pieces.items():
            self.costs[state_by_prefix[piece]] = (
                round(-score * UNITS_PER_NAT) << COUNT_BITS | 1
            )

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> Self:
        """Load the regular pieces of a SentencePiece model. Its normalization rules are not applied.

        A unigram model provides log probabilities. A BPE model provides ranks, which are converted using Zipf's law;
        counts then reflect the optimal segmentation and are slightly lower than those from applying the BPE merges.
        """
        model = SentencePieceProcessor(model_file=model_file)
        exclusion_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(model.vocab_size())
            if not any(check(piece_id) for check in exclusion_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in ids]
        if all(score.is_integer() for score in scores):
            harmonic = sum(1 / rank for rank in range(1, len(ids) + 1))
            scores = [-log(rank * harmonic) for rank in range(1, len(ids) + 1)]
        return cls(
            {
                model.id_to_piece(piece_id).replace(SPACE_MARK, " "): score
                for piece_id, score in zip(ids, scores)
            }
        )

    def best_cuts(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost (in millionths of a nat) and token count of each pre-token's best segmentation."""
        lengths = np.diff(arrays.to_ragged_bytes(pretokens)[1])
        long_lengths = np.sort(
            lengths[(lengths > ORDINARY_BYTES) & (lengths < 1 << COUNT_BITS)]
        )
        in_trie = lengths <= (
            long_lengths[-MIN_TRIE_WIDTH]
            if len(long_lengths) >= MIN_TRIE_WIDTH
            else ORDINARY_BYTES
        )
        costs, token_counts = np.zeros((2, len(pretokens)), np.int64)
        costs[in_trie], token_counts[in_trie] = np.divmod(
            self._least_costs(pretokens.filter(in_trie)), 1 << COUNT_BITS
        )
        for index in np.flatnonzero(~in_trie):
            costs[index], token_counts[index] = self._best_cut_alone(
                pretokens[index].as_py()
            )
        return costs, token_counts

    @cached_property
    def _steps(self) -> dict[int, tuple[int, int]]:
        """Transition table mapping each edge to its target state and the cost of the piece that ends there."""
        return dict(
            zip(
                self.edges.tolist(),
                enumerate((self.costs[1:] >> COUNT_BITS).tolist(), 1),
            )
        )

    def _best_cut_alone(self, pretoken: bytes) -> tuple[int, int]:
        """Return (cost, token count) for one pre-token, using a forward pass that tracks only the active matches."""
        transitions = self._steps
        best = (0, 0)
        active = []
        for byte in pretoken:
            prev_active = [(0, best), *active]
            active = []
            candidates = []
            for state, prefix_cost in prev_active:
                if transition := transitions.get(state << 8 | byte):
                    active.append((transition[0], prefix_cost))
                    candidates.append(
                        (prefix_cost[0] + transition[1], prefix_cost[1] + 1)
                    )
            best = min(candidates)
        return best

    def _least_costs(self, pretokens: pa.Array) -> np.ndarray:
        """Return the packed cost of each pre-token's best segmentation, building and scoring their trie level by level."""
        data, bounds = arrays.to_ragged_bytes(pretokens)
        lengths = np.diff(bounds)
        costs = np.zeros(len(pretokens), np.int64)
        pending = np.flatnonzero(lengths)
        nodes = np.zeros(len(pending), np.int64)
        # Each node has a ragged list of active piece matches: their states and the cost of the prefix before each.
        states = np.zeros(1, np.int64)
        prefix_costs = np.zeros(1, np.int64)
        active_bounds = np.array([0, 1])
        for depth in range(lengths.max(initial=0)):
            branches, nodes = np.unique(
                nodes << 8 | data[bounds[pending] + depth], return_inverse=True
            )
            parents = branches >> 8
            counts = np.diff(active_bounds)[parents]
            parent_matches = arrays.concat_ranges(active_bounds[parents], counts)
            match_nodes = np.repeat(np.arange(len(parents)), counts)
            edge_keys = states[parent_matches] << 8 | branches[match_nodes] & 0xFF
            edge_indices = self.edges.searchsorted(edge_keys)
            has_edge = self.edges.take(edge_indices, mode="clip") == edge_keys
            states = edge_indices[has_edge] + 1
            prefix_costs = prefix_costs[parent_matches[has_edge]]
            node_starts = np.flatnonzero(arrays.is_run_start(match_nodes[has_edge]))
            best_costs = np.minimum.reduceat(
                prefix_costs + self.costs[states], node_starts
            )
            states = np.insert(states, node_starts, 0)
            prefix_costs = np.insert(prefix_costs, node_starts, best_costs)
            active_bounds = np.append(
                node_starts + np.arange(len(node_starts)), len(states)
            )
            is_complete = lengths[pending] == depth + 1
            costs[pending[is_complete]] = best_costs[nodes[is_complete]]
            pending = pending[~is_complete]
            nodes = nodes[~is_complete]
        return costs


def _is_pretoken_start(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    is_space = data == ord(" ")
    return is_space & arrays.is_run_start(is_space)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return doc_id, n_pretokens, n_tokens and the `log_probability` of the best segmentation for each row.

    Ties are broken by fewest tokens. As in SentencePiece, a space is prepended to the text, and a pre-token is a word of
    any length with its leading spaces. An out-of-vocabulary character counts as one token per byte. A null or empty
    text has no tokens; null ids and duplicate rows are preserved.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in arrays.group_batches(batches):
            chunks = arrays.DeduplicatedChunks(batch_group, _is_pretoken_start)
            costs, token_counts = vocabulary.best_cuts(chunks.distinct)
            for batch, indices, bounds in chunks:
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_pretokens": np.diff(bounds),
                        "n_tokens": np.diff(
                            arrays.lengths_to_offsets(token_counts[indices])[bounds]
                        ),
                        "log_probability": -np.diff(
                            arrays.lengths_to_offsets(costs[indices])[bounds]
                        )
                        / UNITS_PER_NAT,
                    }
                )

    prefixed_text = F.when(
        F.col("text") != "",
        F.concat(F.lit(" "), F.replace("text", F.lit(SPACE_MARK), F.lit(" "))),
    )
    texts = docs.select(F.col("doc_id").cast("long"), utf8(prefixed_text).alias("data"))
    return texts.mapInArrow(
        count_partition,
        "doc_id bigint, n_pretokens bigint, n_tokens bigint, log_probability double",
    )
