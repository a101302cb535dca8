import random
from itertools import combinations

from tests.compare import assert_same_rows, connect, collect_sorted
from tests.llm.corpus import (
    edge_case_rows,
    split_on_whitespace,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tillhouse.llm import queries
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def brute_force_duplicate_groups(rows, config):
    def build_shingles(text):
        words = split_on_whitespace(text)
        starts = range(max(len(words) - config.words + 1, bool(words)))
        return {tuple(words[start : start + config.words]) for start in starts}

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if roots[left_id] != roots[right_id] and 100 * len(
            left_set & right_set
        ) >= config.percent * len(left_set | right_set):
            min_root, max_root = sorted([roots[left_id], roots[right_id]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sort_rows(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_sample_data_matches_reference_sql(spark, data_sets):
    expected = (
        connect(data_sets["sf0.01"])
        .sql(queries.sql_for("near_duplicates"))
        .to_arrow_table()
    )
    assert_same_rows(queries.near_duplicates(spark, data_sets["sf0.01"]), expected)


def test_edge_cases_transitive_chains_and_threshold_match_brute_force(spark):
    words = [f"n{i}" for i in range(400)]
    rows = edge_case_rows() + [
        (20, "ONE"),
        (21, "two\twords"),
        (22, "words two"),
        (23, ""),
        (24, generate_text(3, 80)),
    ]
    rows += [
        (25, generate_text(1, 29_000)),
        (26, generate_text(5, 59)),
        (26, generate_text(6, 59)),
    ]
    rows += [
        (100 - step, " ".join(words[5 * step : 5 * step + 100])) for step in range(20)
    ]
    # 17 of 20 shared shingles meets the 85% threshold; 11 of 13 falls just below it.
    rows += [(200, " ".join(words[300:322])), (201, " ".join(words[300:319]))]
    rows += [(202, " ".join(words[350:365])), (203, " ".join(words[350:363]))]
    config = SimilarityConfig(words=3, percent=85)
    actual = collect_sorted(
        near_duplicate_groups(create_documents_df(spark, rows), config)
    )
    assert actual == brute_force_duplicate_groups(rows, config)
    assert {(100, 98, 81, False), (201, 17, 200, False), (203, 11, 203, True)} <= set(
        actual
    )


def test_group_spanning_many_tiles_loses_no_edges(spark, like_a_cluster):
    rng = random.Random(7)
    base_text = generate_text(8, 200)
    texts = [apply_random_edits(base_text, 1, rng) for _ in range(80)]
    for _ in range(40):
        dissimilar_text = apply_random_edits(base_text, 5, rng)
        texts += [dissimilar_text, apply_random_edits(dissimilar_text, 2, rng)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_duplicate_groups(rows, SimilarityConfig())
    assert 20 < sum(is_canonical for *_, is_canonical in expected) <= 41
    assert (
        collect_sorted(
            near_duplicate_groups(create_documents_df(spark, rows), tile_bytes=15_000)
        )
        == expected
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (3, generate_text(1, 99)),
        (2, generate_text(1, 100)),
        (2, generate_text(1, 100)),
        (None, generate_text(1, 100)),
        (4, None),
        (5, None),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id", "document") == [
        (doc_id, "document") for doc_id in (None, 2, 4, 5)
    ]
