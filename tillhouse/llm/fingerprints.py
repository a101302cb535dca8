"""Text fingerprints whose similarity decreases as edit distance increases.

Implements Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019). Each k-mer of a
text's UTF-8 bytes is tagged with its occurrence index to account for repeats. For each of several hash functions,
the tagged k-mers with the smallest hashes are sorted by position in the text, and that tuple is hashed into one
signature slot. Two texts match in a slot if they share those k-mers in the same order, so unlike plain MinHash,
the fingerprint is sensitive to reordered passages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import utf8

SLOT_DIGITS = 8

# Limit the number of hash values computed at once so that they fit in the CPU cache.
MAX_CELLS_PER_BATCH = 2**16

# This byte never occurs in valid UTF-8.
PADDING = b"\xff"


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash fingerprint generator. Fingerprints are comparable only if built with the same settings."""

    kmer_bytes: int = 8
    tuple_length: int = 2
    slots: int = 128

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text as a hex string with eight digits per slot.

        The result is deterministic and never null: null text is treated as empty. A text with too few
        k-mers to fill a tuple is padded.
        """
        return F.arrow_udf(self.of_texts, "string")(utf8(text))

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Compute the `fingerprint` of each text in an Arrow binary array, for use inside a task."""
        data, offsets = arrays.to_ragged_bytes(texts)
        multipliers = arrays.odd_multipliers(self.slots).astype(np.uint32)
        signatures = (
            self._signature(data[start:end], multipliers)
            for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(
            [signature.astype(">u4").tobytes().hex() for signature in signatures],
            pa.string(),
        )

    def _numbered_kmers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text position of each (k-mer, occurrence index) pair."""
        pad_length = self.kmer_bytes + self.tuple_length - 1 - len(data)
        if pad_length > 0:
            data = np.frombuffer(data.tobytes() + PADDING * pad_length, np.uint8)
        kmers = (
            arrays.ngram_hashes(arrays.BYTE_HASHES.take(data), self.kmer_bytes)
            >> 31
            << 31
        )
        # Pack positions into the low bits so that a single sort orders by k-mer, then by position.
        packed = np.sort(kmers | np.arange(len(kmers), dtype=np.uint64))
        kmers = packed >> 31 << 31
        return (
            arrays.splitmix64(kmers | arrays.index_in_run(kmers).view(np.uint64)),
            packed - kmers,
        )

    def _signature(self, data: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        kmer_hashes, positions = self._numbered_kmers(data)
        seeds = kmer_hashes.astype(np.uint32) | 1
        selected = np.empty((self.slots, self.tuple_length), np.int64)
        batch_size = max(1, MAX_CELLS_PER_BATCH // len(seeds))
        for start in range(0, self.slots, batch_size):
            hashes = multipliers[start : start + batch_size, None] * seeds
            rows = np.arange(len(hashes))
            for rank in range(self.tuple_length):
                selected[start : start + batch_size, rank] = min_indices = (
                    hashes.argmin(axis=1)
                )
                hashes[rows, min_indices] = 0xFFFFFFFF
        ordered_indices = np.take_along_axis(
            selected, positions[selected].argsort(axis=1), axis=1
        )
        signature = np.zeros(self.slots, np.uint64)
        for column in kmer_hashes[ordered_indices].T:
            signature = arrays.splitmix64(signature + column)
        return signature >> 32


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two fingerprints, from 0 to 1, or null if either is null."""
    slots = (
        F.regexp_extract_all(fingerprint, F.lit(f".{{{SLOT_DIGITS}}}"), 0)
        for fingerprint in (left, right)
    )
    matches = F.zip_with(
        *slots, lambda left_slot, right_slot: (left_slot == right_slot).cast("int")
    )
    return (
        F.aggregate(matches, F.lit(0), lambda acc, x: acc + x)
        * SLOT_DIGITS
        / F.length(left)
    )
