import os
import random
import re

from tokenizers import Tokenizer, models

from tests.compare import get_physical_plan, collect_sorted
from tests.llm.corpus import (
    edge_case_rows,
    create_documents_df,
    sort_rows,
    read_document_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.token_counts import (
    FALLBACK_PENALTY,
    MIN_TRIE_WIDTH,
    Vocabulary,
    count_tokens,
)

# Use integer log probabilities so that different segmentations can tie.
PIECES = {
    " ": -2,
    "  ": -3,
    "a": -2,
    "b": -2,
    "ab": -4,
    " a": -5,
    "bab": -3,
    "abab": -9,
    "é": -3,
    "zzz": -1,
    "ka": -2,
}


def pretokenize(text):
    return re.findall(" +[^ ]*", " " + text.replace("▁", " ")) if text else []


def viterbi_cost_and_count(pretoken: bytes) -> tuple[int, int]:
    """Return (cost, token count) for the Viterbi segmentation of a single pre-token."""
    costs = {
        bytes([byte]): FALLBACK_PENALTY - min(PIECES.values()) for byte in set(pretoken)
    }
    costs |= {piece.encode(): -score for piece, score in PIECES.items()}
    best = [(0, 0)]
    for end in range(1, len(pretoken) + 1):
        starts = [
            start
            for start in range(max(0, end - 4), end)
            if pretoken[start:end] in costs
        ]
        best.append(
            min(
                (best[start][0] + costs[pretoken[start:end]], best[start][1] + 1)
                for start in starts
            )
        )
    return best[-1]


def reference_token_counts(rows):
    for doc_id, text in rows:
        segmentations = [
            viterbi_cost_and_count(pretoken.encode()) for pretoken in pretokenize(text)
        ]
        yield doc_id, len(segmentations), sum(
            n_tokens for _, n_tokens in segmentations
        ), -sum(cost for cost, _ in segmentations)


def test_edge_cases_and_ties_match_reference_viterbi(spark):
    rng = random.Random(6)
    rows = edge_case_rows() + [
        (100 + i, "".join(rng.choices("aabb é漢", k=40))) for i in range(300)
    ]
    assert collect_sorted(
        count_tokens(create_documents_df(spark, rows), Vocabulary(PIECES))
    ) == sort_rows(reference_token_counts(rows))


def test_text_without_spaces_is_segmented_as_one_pretoken(spark):
    rng = random.Random(7)
    rows = [
        (i, "".join(rng.choices("aabbzé", k=4_000 + 10 * i)))
        for i in range(2 * MIN_TRIE_WIDTH)
    ]
    rows += [(-1, "z" * 9_000), (-2, "漢" * 30_000 + "bab" * 100)]
    counts_df = count_tokens(
        create_documents_df(spark, rows, partitions=1), Vocabulary(PIECES)
    )
    assert collect_sorted(counts_df) == sort_rows(reference_token_counts(rows))


def test_handles_empty_input_and_long_multibyte_word(spark):
    vocabulary = Vocabulary(PIECES)
    assert (
        collect_sorted(count_tokens(create_documents_df(spark, []), vocabulary)) == []
    )
    assert collect_sorted(
        count_tokens(create_documents_df(spark, [(1, None), (2, "")]), vocabulary)
    ) == [(1, 0, 0, 0), (2, 0, 0, 0)]
    assert collect_sorted(
        count_tokens(create_documents_df(spark, [(1, "é" * 5_000)]), vocabulary)
    ) == [(1, 1, 5_001, -15_002)]


def test_sample_documents_match_unigram_tokenizer(spark, data_sets):
    vocabulary = Vocabulary.from_sentencepiece(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    min_log_prob = min(vocabulary.log_probabilities.values())
    fallbacks = [
        ("<unk>", min_log_prob),
        *((f"<0x{byte:02X}>", min_log_prob) for byte in range(256)),
    ]
    model = Tokenizer(
        models.Unigram([*fallbacks, *vocabulary.log_probabilities.items()], 0, True)
    ).model
    rows = read_document_rows(data_sets["sf0.001"])
    counts_df = queries.token_counts(spark, data_sets["sf0.001"])
    expected = [
        (doc_id, sum(len(model.tokenize(pretoken)) for pretoken in pretokenize(text)))
        for doc_id, text in rows
    ]
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == sorted(expected)
    assert "Exchange" not in get_physical_plan(counts_df)
