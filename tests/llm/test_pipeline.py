from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import edge_case_rows, create_documents_df, generate_text
from tests.llm.test_packing import assert_well_packed
from tests.llm.test_quality import generate_junk_text
from tillhouse.sources.scratch import materialize

FOOTER = "lo mi ré lo su mi lo."


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [
        (doc_id, f"{generate_text(doc_id, 300)}\n{FOOTER}", "abc"[doc_id % 3])
        for doc_id in range(100, 160)
    ]
    junk = [(doc_id, generate_junk_text(doc_id), "a") for doc_id in range(200, 230)]
    near_duplicates = [
        (300, generate_text(100, 300), "b"),
        (301, generate_text(101, 295), None),
    ]
    labels = {doc_id: 1 for doc_id, *_ in clean} | {doc_id: 0 for doc_id, *_ in junk}
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": list(labels.values())}),
        tmp_path / "labels.parquet",
    )
    edge_cases = [row for row in edge_case_rows() if row[0] not in (6, 7, 8)]
    docs = create_documents_df(
        spark, clean + junk + near_duplicates + edge_cases
    ).withColumn("n_chars", F.length("text").cast("long"))

    stage_outputs, current_df = [], docs
    for _, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == docs.dtypes
        current_df = materialize(stage(spark, current_df, str(tmp_path)))
        stage_outputs.append(current_df.collect())
    filtered, stripped, deduplicated, mixed, packed = stage_outputs

    def count_by_id(rows):
        return Counter(row[0] for row in rows)

    assert (
        count_by_id(filtered)
        == count_by_id(stripped)
        == count_by_id(clean + near_duplicates + edge_cases)
    )
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text)
        for row in stripped
        if row.text is not None
    )
    assert count_by_id(stripped) - count_by_id(deduplicated) == Counter([300, 301, 9])
    assert {
        count for doc_id, count in count_by_id(mixed).items() if doc_id is not None
    } == {1, 2}
    assert set(mixed) <= set(deduplicated)
    assert count_by_id(row for row in packed if row.piece == 0) == count_by_id(mixed)
    assert_well_packed(
        [(row.sequence_id, row.offset, row.length) for row in packed], 2048
    )


def test_empty_corpus_produces_no_sequences(spark, data_sets, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{data_sets['sf0.001']}/{name}").empty_table(),
            tmp_path / name,
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
