import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import edge_case_rows, create_documents_df, generate_text
from tillhouse.llm.fingerprints import OrderMinHash, fingerprint_similarity
from tillhouse.sources.scratch import create_literal_df


def compute_similarities(spark, pairs, hasher=OrderMinHash()):
    pairs_df = create_literal_df(spark, pairs, "one string, other string").coalesce(1)
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(
                hasher.fingerprint("one"), hasher.fingerprint("other")
            )
        ).collect()
    ]


def expected_match_probability(left: str, right: str, k: int) -> float:
    """Return the fraction of all pairs of occurrence-indexed k-mers that appear in both texts in the same order."""

    def index_kmers(text):
        kmers = [text[start : start + k] for start in range(len(text) - k + 1)]
        return {
            (kmer, kmers[:position].count(kmer)): position
            for position, kmer in enumerate(kmers)
        }

    left_kmers = index_kmers(left)
    right_kmers = index_kmers(right)
    positions = [right_kmers[kmer] for kmer in left_kmers if kmer in right_kmers]
    union_size = len(left_kmers | right_kmers)
    return sum(a < b for n, b in enumerate(positions) for a in positions[:n]) / (
        union_size * (union_size - 1) / 2
    )


def test_similarity_estimates_fraction_of_kmer_pairs_in_same_order(spark):
    rng = random.Random(2)
    first, second, third = ("".join(rng.choices("acgt", k=150)) for _ in range(3))
    pairs = [
        (first + second, second + first),
        (first + second, first + third),
        ("ab" * 20, "ab" * 60),
        (first, first),
    ]
    expected = [expected_match_probability(*pair, k=6) for pair in pairs]
    assert expected[0] < 0.6 and expected[2] < 0.15
    assert compute_similarities(
        spark, pairs, OrderMinHash(kmer_bytes=6, slots=4096)
    ) == pytest.approx(expected, abs=0.03)


def test_similarity_decreases_with_edit_rate(spark):
    text = generate_text(1, 2_000)
    rng = random.Random(1)

    def apply_edits(edit_rate):
        return "".join("#" if rng.random() < edit_rate else char for char in text)

    actual = compute_similarities(
        spark,
        [
            (text, other)
            for other in (
                text,
                *map(apply_edits, (0.002, 0.015, 0.05)),
                generate_text(2, 2_000),
            )
        ],
    )
    assert (
        actual == sorted(set(actual), reverse=True)
        and actual[0] == 1
        and actual[1] > 0.8
        and actual[-1] < 0.1
    )


def test_fingerprint_depends_only_on_text(spark):
    rows = edge_case_rows()
    fingerprint = OrderMinHash().fingerprint("text")
    actual = (
        create_documents_df(spark, rows + rows[::-1])
        .select(F.coalesce("text", F.lit("")), fingerprint)
        .collect()
    )
    texts = {text or "" for _, text in rows}
    assert len(actual) == 2 * len(rows) and len(set(actual)) == len(
        {row[1] for row in actual}
    ) == len(texts)
    assert {len(row[1]) for row in actual} == {1024}
    assert create_documents_df(spark, []).select(fingerprint).collect() == []
