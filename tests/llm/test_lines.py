from collections import defaultdict

from tests.compare import assert_same_rows, connect, get_physical_plan, collect_sorted
from tests.llm.corpus import ASCII_LOWER, edge_case_rows, create_documents_df, sort_rows
from tillhouse.llm import queries
from tillhouse.llm.documents import WHITE_SPACE
from tillhouse.llm.lines import LineIndex, drop_frequent_lines, line_hashes


def reference_drop_frequent_lines(rows, min_documents):
    def normalize(line):
        return line.strip(WHITE_SPACE).translate(ASCII_LOWER)

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id, text))
    docs_by_line[""].clear()
    return sort_rows(
        (
            doc_id,
            text
            and "\n".join(
                line
                for line in text.split("\n")
                if len(docs_by_line[normalize(line)]) < min_documents
            ),
        )
        for doc_id, text in rows
    )


def test_sample_data_matches_reference_sql(spark, data_sets):
    result = queries.frequent_lines(spark, data_sets["sf0.01"])
    assert_same_rows(
        result,
        connect(data_sets["sf0.01"])
        .sql(queries.sql_for("frequent_lines"))
        .to_arrow_table(),
    )
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Pandas", "Arrow")
    )


def test_edge_case_rows_match_brute_force(spark, like_a_cluster):
    rows = edge_case_rows() + [
        (20, "Menu\nown a\n\nÉté"),
        (21, "own b\n  MENU\t\r\n\nété\nmenu"),
        (22, "\x0bmenu\x0c"),
        (23, "menu \nÉté\n\ntwice\ntwice\ntwice"),
        (24, "twice\nmenu\n"),
        (24, "twice\nmenu\n"),
        (None, "menu\nown c"),
        (None, "own d\nmenu"),
        (25, "\n".join(f"line {i}\nmenu" for i in range(20_000))),
    ]
    docs = create_documents_df(spark, rows)
    stripped_df = drop_frequent_lines(docs, min_documents=3, batches=2)
    assert stripped_df.columns == docs.columns
    expected = [(*row, "dropped") for row in reference_drop_frequent_lines(rows, 3)]
    assert collect_sorted(stripped_df, "doc_id", "text", "dropped") == expected


def test_index_accumulates_counts_across_batches_compactions_and_restarts(
    spark, tmp_path
):
    rows = [
        (doc_id, f"everywhere\nodd {doc_id % 2}\nown {doc_id}") for doc_id in range(5)
    ]
    incomplete_run_dir = tmp_path / "level-0-batches-2-2-buckets-2-killed"
    incomplete_run_dir.mkdir()
    frequent_counts = []
    for batch_id, row in enumerate(rows):
        index = LineIndex(spark, str(tmp_path), min_documents=3, buckets=2)
        for _ in range(2):
            index.add(line_hashes(create_documents_df(spark, [row])), batch_id)
        frequent_counts.append(index.frequent().count())
    assert frequent_counts == [0, 0, 1, 1, 2]
    assert [run[:3] for run in index.runs()] == [(2, 0, 3), (0, 4, 4)]
    assert len(index.superseded()) == 7 and incomplete_run_dir.exists()
    assert spark.read.parquet(index.runs()[-1].path).count() == 2

    docs = create_documents_df(spark, rows)
    assert collect_sorted(
        index.strip(docs, line_hashes(docs)), "doc_id", "text"
    ) == reference_drop_frequent_lines(rows, 3)
