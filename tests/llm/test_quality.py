import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted
from tests.llm.corpus import edge_case_rows, create_documents_df, generate_text
from tillhouse.llm import queries
from tillhouse.llm.quality import fit_classifier
from tillhouse.sources.scratch import create_literal_df


def create_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, quality int")


def generate_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return generate_text(seed, 150).upper().replace(" ", "!! ")


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_sets):
    label_columns = pq.read_table(f"{data_sets['sf0.1']}/labels.parquet").to_pydict()
    labels = dict(zip(label_columns["doc_id"], label_columns["quality"]))
    rows = queries.quality_scores(spark, data_sets["sf0.1"]).collect()
    assert len(rows) == 10_000
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    eval_rows = [
        (labels[row.doc_id], row.predicted, row.score)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred, scores = np.array(eval_rows).T
    assert y_pred[y_true == 1].mean() > 0.98 and y_pred[y_true == 0].mean() < 0.1
    assert np.mean((scores - y_true) ** 2) < 0.02


def test_training_ignores_held_out_labels_and_row_order(spark, data_sets, tmp_path):
    labels_df = spark.read.parquet(f"{data_sets['sf0.001']}/labels.parquet")
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs = queries.read_documents(spark, data_sets["sf0.001"])
    expected = queries.quality_classifier(docs, data_sets["sf0.001"])
    assert queries.quality_classifier(docs.repartition(3), str(tmp_path)) == expected


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (
            doc_id,
            (
                generate_junk_text(doc_id)
                if doc_id % 4 == 0
                else generate_text(doc_id, 150)
            ),
        )
        for doc_id in range(100, 180)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id, _ in rows] * 2
    labels += [
        (None, 1),
        (1, 0),
        (2, 0),
        (4, None),
        (5, 0),
        (5, 1),
        (7, 1),
        (9, 1),
        (999, 0),
    ]
    docs = create_documents_df(
        spark,
        [
            *rows,
            *edge_case_rows(),
            (200, generate_junk_text(0)),
            (201, generate_text(0, 30) + generate_junk_text(0) * 20),
        ],
    )
    scored_rows = collect_sorted(
        docs.select(
            "doc_id", fit_classifier(docs, create_labels_df(spark, labels)).score()
        )
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == docs.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert (
        scores[1] == scores[2] > 0.5
        and scores[2**63 - 1] > 0.7
        and max(scores[200], scores[201]) < 0.3
    )


@pytest.mark.parametrize("marks, prior", [([], 0.5), ([(4, 1), (5, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks, prior):
    docs = create_documents_df(spark, edge_case_rows())
    scores = docs.select(
        fit_classifier(docs, create_labels_df(spark, marks)).score()
    ).collect()
    assert [score for (score,) in scores] == pytest.approx(
        [prior] * len(edge_case_rows())
    )
