import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import collect_sorted
from tests.llm.corpus import (
    alphanumeric_words,
    edge_case_rows,
    create_documents_df,
    generate_text,
    read_document_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.search import SearchIndex, series_per_block
from tillhouse.llm.wand import PostingLists, QueryBatch


def brute_force_bm25(rows, query_rows, k):
    doc_terms = [
        (doc_id, Counter(alphanumeric_words(text)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    mean_length = sum(counts.total() for _, counts in doc_terms) / len(doc_terms)
    postings = defaultdict(list)
    for doc_index, (_, counts) in enumerate(doc_terms):
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        for term, count in counts.items():
            postings[term].append((doc_index, count * 2.2 / (count + length_norm)))
    for query_id, text in sorted(query_rows):
        scaled_scores = Counter()
        for term in set(alphanumeric_words(text)):
            idf = math.log(
                1
                + (len(doc_terms) - len(postings[term]) + 0.5)
                / (len(postings[term]) + 0.5)
            )
            for doc_index, impact in postings[term]:
                scaled_scores[doc_index] += math.ceil(idf * impact * 1e6)
        top_k = sorted(
            (-score, doc_terms[doc_index][0])
            for doc_index, score in scaled_scores.items()
        )[:k]
        yield from (
            (query_id, rank, doc_id, -neg_score / 1e6)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
        )


def assert_same_hits(actual, expected):
    actual, expected = collect_sorted(actual), list(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-5
    )


def create_queries_df(spark, rows):
    return create_documents_df(spark, rows).withColumnRenamed("doc_id", "query_id")


def test_sample_data_matches_brute_force(spark, data_sets):
    rows = read_document_rows(data_sets["sf0.01"])
    expected = brute_force_bm25(rows, [row for row in rows if row[0] % 20 == 0], 10)
    assert_same_hits(queries.best_matches(spark, data_sets["sf0.01"]), expected)


def test_handles_edge_case_rows_and_ties_across_shards_and_blocks(
    spark, like_a_cluster
):
    rows = edge_case_rows() + [
        (3_000 - n, generate_text(0 if n % 3 == 0 else n, 20 + n % 2 * 50))
        for n in range(1_500)
    ]
    query_rows = [
        (1, None),
        (2, "?!"),
        (3, "unheard"),
        (4, "WORDS words"),
        (5, "lo"),
        (6, generate_text(0, 20)),
        (7, generate_text(2, 80)),
    ]
    query_rows += [
        (query_id, generate_text(query_id, 200)) for query_id in range(10, 100)
    ]
    index = SearchIndex.build(create_documents_df(spark, rows), shard_bytes=60_000)
    hits_df = index.search(
        create_queries_df(spark, [*query_rows, query_rows[5], (None, "lo")]),
        k=7,
        block_bytes=50_000,
    )
    assert_same_hits(hits_df, brute_force_bm25(rows, query_rows, 7))
    assert index.search(create_queries_df(spark, [])).isEmpty()


def test_queries_with_duplicate_text_get_same_hits(spark, like_a_cluster):
    rows = [
        (doc_id, generate_text(0 if doc_id % 3 == 0 else doc_id, 30))
        for doc_id in range(300)
    ]
    hits_df = SearchIndex.build(create_documents_df(spark, rows)).search(
        create_queries_df(spark, rows), k=3
    )
    assert_same_hits(hits_df, brute_force_bm25(rows, rows, 3))


def test_queries_with_same_id_share_one_ranking(spark):
    index = SearchIndex.build(
        create_documents_df(spark, [(1, "ka"), (2, "lo"), (3, "lo"), (4, "mi")])
    )
    hits_df = index.search(
        create_queries_df(spark, [(7, "ka"), (7, "lo"), (8, "lo")]), k=2
    )
    assert collect_sorted(hits_df, "query_id", "rank", "doc_id") == [
        (7, 1, 1),
        (7, 2, 2),
        (8, 1, 2),
        (8, 2, 3),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no documents", "no words"]
)
def test_empty_index_returns_no_hits(spark, rows):
    assert (
        SearchIndex.build(create_documents_df(spark, rows))
        .search(create_queries_df(spark, [(1, "lo")]))
        .isEmpty()
    )


def test_pruning_skips_scoring_most_documents():
    def build_postings(has_term):
        _, doc_indices = np.nonzero(has_term.T)
        doc_ids, term_ids = map(np.arange, has_term.shape)
        return PostingLists(
            doc_ids,
            has_term.sum(1),
            term_ids,
            has_term.sum(0),
            doc_indices.astype("<u2"),
            np.ones_like(doc_indices),
        )

    has_term = np.random.default_rng(0).random((4_000, 1_000)) < 5 / (
        6 + np.arange(1_000)
    )
    batch = QueryBatch(
        build_postings(has_term[:50]), -np.log(has_term.mean(axis=0)), k=5
    )
    batch.visit(build_postings(has_term), 1.2, 0.75, has_term.sum(axis=1).mean())
    assert (
        batch.best_ids[:, 0].tolist() == list(range(50))
        and batch.scored < 0.1 * 50 * 4_000
    )


@pytest.mark.parametrize("cores", [1, 6, 12, 100])
def test_last_wave_of_search_tasks_leaves_few_cores_idle(cores):
    for num_blocks in range(1, 60):
        num_tasks = num_blocks * series_per_block(num_blocks, cores)
        assert (
            num_tasks >= 2 * cores
            and num_tasks / (math.ceil(num_tasks / cores) * cores) > 0.9
        )
