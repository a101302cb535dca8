"""Build packed training sequences from raw documents: filter, remove boilerplate and near-duplicates, mix, pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input schema. Null ids and texts, duplicate rows and empty tables are handled as documented by the
stage's operator in `tillhouse.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import queries
from tillhouse.llm.documents import use_small_batches
from tillhouse.llm.lines import drop_frequent_lines
from tillhouse.llm.mixing import apply_mix_plan
from tillhouse.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tillhouse.sources.scratch import replace_materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a compression classifier trained on the labels in `sf_dir`."""
    use_small_batches(spark)
    return docs.filter(
        queries.quality_classifier(docs, sf_dir).score() >= queries.MIN_QUALITY
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`. No documents are dropped."""
    return drop_frequent_lines(docs, min_documents=10).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity on 5-word shingles), keeping the smallest id in each group."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled zero, one or two times according to the curriculum."""
    return apply_mix_plan(docs, queries.curriculum_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its position in a 2,048-token sequence. Documents sampled twice are packed twice."""
    use_small_batches(spark)
    return queries.packing_report(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs
