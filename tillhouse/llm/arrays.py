"""Vectorized helpers for processing batches of texts as flat arrays.

A ragged array is a flat array plus its `offsets`: item i is `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.documents import WHITE_SPACE

# Bytes of text processed at once. Intermediate arrays use tens of times as much memory.
MAX_SLICE_BYTES = 2**20

# Bytes of text whose words are deduplicated together. Larger groups have a lower fraction of distinct words.
BATCH_GROUP_BYTES = 40 * 2**20

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def byte_mask(characters: str) -> np.ndarray:
    """Return a boolean lookup table over all byte values that marks the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


NOT_WHITE_SPACE = ~byte_mask(WHITE_SPACE)
ASCII_ALPHANUMERIC = byte_mask(ascii_letters + digits)
ALPHANUMERIC_OR_NOT_ASCII = ASCII_ALPHANUMERIC | (np.arange(256) >= 0x80)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def index_in_run(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(indices * is_run_start(values))


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a binary array without nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = texts.buffers()
    dtype = np.dtype(np.int64 if pa.types.is_large_binary(texts.type) else np.int32)
    offsets = np.frombuffer(
        offsets_buffer, dtype, len(texts) + 1, texts.offset * dtype.itemsize
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array as an Arrow binary array without copying its values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into even slices whose `data` column holds at most `target_bytes` plus one more text."""
    for batch in batches:
        _, offsets = to_ragged_bytes(batch["data"])
        split_points = np.linspace(
            0, offsets[-1], offsets[-1] // target_bytes + 1, endpoint=False
        )
        for start, end in pairwise(
            np.unique([*offsets.searchsorted(split_points), len(batch)])
        ):
            yield batch.slice(start, end - start)


def group_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_GROUP_BYTES
) -> Iterator[list[pa.RecordBatch]]:
    """Group the output of `slice_batches` into lists of about `target_bytes` each."""
    group, group_bytes = [], 0
    for batch in slice_batches(batches, min(target_bytes, MAX_SLICE_BYTES)):
        group.append(batch)
        group_bytes += batch.nbytes
        if group_bytes >= target_bytes:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def words(texts: pa.Array, is_word_byte: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of ASCII-lowercased words and each text's offsets into it."""
    data, offsets = to_ragged_bytes(texts)
    in_word = is_word_byte.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return to_binary_array(
        _LOWER_CASE.take(data[in_word]), lengths_to_offsets(ends - starts)
    ), starts.searchsorted(offsets)


def hash_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct strings and each input string's index into those hashes."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)),
        encoded.indices.to_numpy(),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return a deterministic sequence of pseudo-random odd integers."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


_DOUBLING_FACTORS = odd_multipliers(64)
BYTE_HASHES = splitmix64(odd_multipliers(256))


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine item hashes into one hash per n-gram by repeatedly doubling the window up to `ngram_size`."""
    window_size = 1
    for multiplier in _DOUBLING_FACTORS[: (ngram_size - 1).bit_length()]:
        step = min(window_size, ngram_size - window_size)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        window_size += step
    return hashes


class DeduplicatedChunks:
    """Batches of texts split into dictionary-encoded chunks, so that each distinct chunk is processed once.

    `is_chunk_start` takes a batch's bytes and offsets and returns a mask of the bytes that start a chunk.
    """

    def __init__(
        self,
        batches: list[pa.RecordBatch],
        is_chunk_start: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ):
        self._parts = batches
        self._bounds = []
        chunks = []
        for batch in self._parts:
            data, offsets = to_ragged_bytes(batch["data"])
            is_boundary = np.append(is_chunk_start(data, offsets), True)
            is_boundary[offsets] = True
            chunk_offsets = np.flatnonzero(is_boundary)
            chunks.append(to_binary_array(data, chunk_offsets))
            self._bounds.append(chunk_offsets.searchsorted(offsets))
        encoded = pa.chunked_array(chunks, pa.large_binary()).dictionary_encode()
        self.distinct = (
            encoded.chunk(0).dictionary
            if encoded.num_chunks
            else pa.array([], pa.large_binary())
        )
        self._indices = pa.chunked_array(
            [chunk.indices for chunk in encoded.chunks], pa.int32()
        )

    def __iter__(self) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch, its chunks as indices into `distinct`, and each text's offsets into those indices."""
        start = 0
        for batch, offsets in zip(self._parts, self._bounds):
            yield batch, self._indices.slice(start, offsets[-1]).to_numpy(), offsets
            start += offsets[-1]
