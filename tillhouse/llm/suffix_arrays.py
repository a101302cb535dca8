"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest-common-prefix (PLCP) array.

Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009): a suffix is S-type if it
is smaller than the next suffix, L-type if larger, and leftmost S-type (LMS) if it is S-type and follows an L-type. Once
the LMS suffixes are sorted, a forward scan places the L-type suffixes and a backward scan places the S-type ones.
"""

import numpy as np

from tillhouse.llm import arrays

# Each vectorized step processes the suffixes already placed ahead of the scan, up to `MAX_STEP`. When only a few are
# ready, because each induces the next, the scan falls back to a sequential loop for `MIN_STEP` suffixes.
MIN_STEP, MAX_STEP = 2**7, 2**14
_STEPS = np.arange(MAX_STEP)


class _InducedSorter:
    """Sorts the suffixes of one type (L or S) by scanning sorted suffixes and bucketing their predecessors."""

    def __init__(self, text: np.ndarray, type_mask: np.ndarray, alphabet_size: int):
        self.text = text
        self.counts = np.bincount(text[:-1][type_mask[:-1]], minlength=alphabet_size)
        self.symbol_before = np.concatenate(
            [[-1], np.where(type_mask[:-1], text[:-1], -1)], dtype=text.dtype
        )

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Induce the order from `seeds`, sorted suffixes of the opposite type. Seeds come last within each bucket."""
        seed_symbols = self.text[seeds]
        bucket_ends = np.cumsum(self.counts)
        seed_slots = bucket_ends[seed_symbols] + np.arange(len(seeds))
        heads = arrays.lengths_to_offsets(
            self.counts + np.bincount(seed_symbols, minlength=len(bucket_ends))
        )
        queue = np.full(heads[-1], -1, np.int32)
        queue[seed_slots] = seeds
        offset, step = 0, MIN_STEP
        while offset < len(queue):
            lookahead = queue[offset : offset + min(4 * step, MAX_STEP)]
            min_index = lookahead.argmin()
            step = min_index if lookahead[min_index] < 0 else len(lookahead)
            place = self._place_together if step >= MIN_STEP else self._place_in_turn
            step = max(step, MIN_STEP)
            place(queue[offset : offset + step], queue, heads)
            offset += step
        return np.delete(queue, seed_slots)

    def _place_in_turn(
        self, suffixes: np.ndarray, queue: np.ndarray, heads: np.ndarray
    ) -> None:
        symbol_before = self.symbol_before.data
        slots = queue.data
        next_slot = heads.data
        for suffix in suffixes.data:
            if (symbol := symbol_before[suffix]) >= 0:
                slots[next_slot[symbol]] = suffix - 1
                next_slot[symbol] += 1

    def _place_together(
        self, suffixes: np.ndarray, queue: np.ndarray, heads: np.ndarray
    ) -> None:
        keys = (
            self.symbol_before.take(suffixes).astype(np.int64) << 32
            | _STEPS[: len(suffixes)]
        )
        keys.sort()
        keys = keys[keys.searchsorted(0) :]
        symbols = keys >> 32
        queue[heads[symbols] + arrays.index_in_run(symbols)] = (
            suffixes[keys & 0xFFFFFFFF] - 1
        )
        np.add.at(heads, symbols, 1)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A suffix's type is determined by the next differing symbol."""
    changes = np.flatnonzero(text[1:] != text[:-1])
    return np.append(
        np.repeat(text[changes] < text[changes + 1], np.diff(changes, prepend=-1)), True
    )


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the zero-based dense ranks of already sorted substrings."""
    is_new = np.ones(len(starts), bool)
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    offset = 0
    while len(candidates):
        candidates = candidates[
            text[starts[candidates] + offset] == text[starts[candidates - 1] + offset]
        ]
        offset += 1
        is_full_match = lengths[candidates] == offset
        is_new[candidates[is_full_match]] = False
        candidates = candidates[~is_full_match]
    return np.cumsum(is_new, dtype=np.int32) - 1


def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of `text`, which must have at least two symbols and end with a unique 0 sentinel."""
    alphabet_size = int(text.max()) + 1
    is_s_type = _is_s_type(text)
    l_sorter = _InducedSorter(text, ~is_s_type, alphabet_size)
    s_sorter = _InducedSorter(alphabet_size - 1 - text, is_s_type, alphabet_size)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms = np.flatnonzero(is_lms)

    def induce_from(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        l_suffixes = l_sorter.induce(seeds)
        s_suffixes_desc = s_sorter.induce(
            l_suffixes[s_sorter.symbol_before[l_suffixes] >= 0][::-1]
        )
        return l_suffixes, np.append(np.int32(len(text) - 1), s_suffixes_desc[::-1])

    # The scans sort the LMS substrings regardless of the seed order within each bucket.
    _, partially_sorted = induce_from(lms[np.argsort(text[lms], kind="stable")])
    sorted_lms = partially_sorted[is_lms[partially_sorted]]
    lms_indices = np.cumsum(is_lms, dtype=np.int32)[sorted_lms] - 1
    reduced = np.empty(len(lms), np.int32)
    reduced[lms_indices] = _rank_substrings(
        text, sorted_lms, np.diff(lms, append=lms[-1])[lms_indices] + 1
    )
    if reduced.max() + 1 < len(lms):
        sorted_lms = lms[_sorted_suffixes(reduced)]

    bucket_sizes = np.column_stack(
        [l_sorter.counts, np.bincount(text[is_s_type], minlength=alphabet_size)]
    )
    is_l_slot = np.repeat(np.tile([True, False], alphabet_size), bucket_sizes.ravel())
    order = np.empty(len(text), np.int32)
    order[is_l_slot], order[~is_l_slot] = induce_from(sorted_lms)
    return order


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a non-empty byte array, in lexicographic order."""
    return _sorted_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, in text order, the length of each suffix's longest common prefix with its predecessor in `order`.

    Most values are one less than the previous value. Only the irreducible ones are computed, eight bytes at a time
    (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    size = len(data)
    previous = np.empty(size, np.int32)
    previous[order] = np.append(np.int32(size), order[:-1])
    is_reducible = (previous[1:] == previous[:-1] + 1) & (
        data[:-1] == data.take(previous[:-1], mode="clip")
    )
    starts = np.flatnonzero(np.append(True, ~is_reducible))
    uint64_view = np.ndarray(
        size + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    positions = starts
    prev_positions = previous[starts]
    ends = np.zeros(size, np.int32)
    while len(starts):
        difference = uint64_view[positions] ^ uint64_view[prev_positions]
        matched_bytes = np.minimum(
            np.bitwise_count((difference - 1) & ~difference) >> 3,
            size - np.maximum(positions, prev_positions),
        )
        ends[starts] = positions + matched_bytes
        is_full_match = matched_bytes == 8
        starts = starts[is_full_match]
        positions = positions[is_full_match] + 8
        prev_positions = prev_positions[is_full_match] + 8
    return np.maximum.accumulate(ends) - np.arange(size, dtype=np.int32)
