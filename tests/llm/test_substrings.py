import hashlib
import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted
from tests.llm.corpus import (
    edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_text,
    read_document_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.substrings import remove_repeats
from tillhouse.llm.suffix_arrays import permuted_lcp_array, suffix_array


def reference_remove_repeats(rows, min_length):
    """Yield (doc_id, n_bytes, spans, kept) per document, finding repeats by brute-force counting of byte windows."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[start : start + min_length]
        for _, data in encoded_docs
        for start in range(len(data) - min_length + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if window_counts[data[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        runs = (
            list(offsets)
            for is_duplicate, offsets in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        )
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained_bytes


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab", b"aab", b"\0", b"\xff", b"abab" * 6]),
        min_size=1,
        max_size=120,
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts):
    text = b"".join(parts)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_offsets = suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_offsets.tolist() == expected
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)
    ]
    assert permuted_lcp_array(np.frombuffer(text, np.uint8), suffix_offsets)[
        suffix_offsets
    ].tolist() == [0, *lcp_lengths]


def test_sample_documents_match_brute_force(spark, data_sets):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_remove_repeats(
            read_document_rows(data_sets["sf0.001"]), 200
        )
    ]
    assert collect_sorted(
        queries.repeated_substrings(spark, data_sets["sf0.001"])
    ) == sorted(expected)


def test_edge_cases_and_repeats_near_min_length_match_brute_force(spark):
    rng = random.Random(4)
    at_threshold, below_threshold, split_text, repeat_unit = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (200, 199, 300, 3)
    )
    rows = edge_case_rows() + [
        (20, f"x{at_threshold}y"),
        (21, at_threshold),
        (22, f"x{below_threshold}x"),
        (23, f"y{below_threshold}y"),
    ]
    rows += [
        (24, split_text[:150]),
        (25, split_text[150:]),
        (26, split_text),
        (27, "é" * 100),
        (28, "ü" * 101),
    ]
    rows += [
        (29, f"á{generate_text(9, 60)}á"),
        (30, f"š{generate_text(9, 60)}à"),
        (31, (repeat_unit * 68)[:203]),
        (32, generate_text(1, 20_000)),
    ]
    rows += [
        (40 + size, letter * size) for size, letter in zip(range(199, 204), "klmno")
    ]
    assert collect_sorted(
        remove_repeats(create_documents_df(spark, rows))
    ) == sort_rows(reference_remove_repeats(rows, 200))
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()


def test_removes_frequent_passage_whose_contexts_exceed_shard_size(
    spark, like_a_cluster
):
    rng = random.Random(5)

    def random_text(length_limit):
        return "".join(rng.choices("abc", k=rng.randrange(length_limit)))

    passages = [
        "a phrase that falls just short",
        "and a passage that is longer than one window",
        "ab" * 20,
        "",
    ]
    rows = [
        (doc_id, random_text(30) + rng.choice(passages) + random_text(30))
        for doc_id in range(400)
    ]
    result_df = remove_repeats(
        create_documents_df(spark, rows), min_length=36, shard_bytes=1_500
    )
    assert collect_sorted(result_df) == sort_rows(reference_remove_repeats(rows, 36))
