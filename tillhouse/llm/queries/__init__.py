"""Queries that run each corpus operator with its production settings, given a Spark session and a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars) and `labels.parquet` (doc_id, quality).
Results are per-document reports, with counts and digests in place of the texts and token ids the operators return.
Tokenizer files are loaded from the given directory, which defaults to the `TOKENIZER_DIR` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import text_or_empty, use_small_batches
from tillhouse.llm.license_templates import NAME_TEMPLATES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.lines import drop_frequent_lines
from tillhouse.llm.mixing import plan_mix, assign_schedules_round_robin
from tillhouse.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tillhouse.llm.packing import pack
from tillhouse.llm.quality import CompressionClassifier, fit_classifier
from tillhouse.llm.search import SearchIndex
from tillhouse.llm.substrings import remove_repeats
from tillhouse.llm.token_counts import Vocabulary, count_tokens
from tillhouse.llm.token_ids import token_pieces

# Weights at the start, middle and end of training. The schedules decay, ramp up and peak midway, averaging 3, 1 and 2.
CURRICULUM = ((4.5, 3, 1.5), (0.5, 1, 1.5), (1.5, 2.5, 1.5))

MIN_QUALITY = 0.3


def sql_for(name: str) -> str:
    """Return the equivalent SQL (DuckDB dialect) for the query `name`, which must have a .sql file in this package."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer_file(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_classifier(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Fit a classifier on 80% of the labels in `data_dir`, holding out the rest for evaluation."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return fit_classifier(docs, labels.filter(~_is_held_out()))


def curriculum_plan(docs: DataFrame) -> DataFrame:
    """Plan a `CURRICULUM` mix with a budget of 1.5 times the corpus word count and at most two epochs per document."""
    return plan_mix(
        docs,
        assign_schedules_round_robin(docs, CURRICULUM),
        budget_share=1.5,
        max_epochs=2,
    )


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Report each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    pieces = token_pieces(
        docs,
        _tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
        max_length=2048,
        end_id=0,
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix and its source's target, ordered by first use."""
    report = curriculum_plan(read_documents(spark, data_dir)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        "source",
        F.get("positions", 0).alias("first_position"),
    )
    return report.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses in each document. The `base` columns cover only plain mentions of MIT, Apache and the GPL."""

    def format_labels(matches_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(matches_column)["label"])), ","
        )

    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(
            [template.name for template in NAME_TEMPLATES]
        ),
    )
    scanned = scan_licenses(read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.confidence"), F.lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 3-word shingles and an 85% similarity threshold."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(words=3, percent=85)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_report` for all documents."""
    return packing_report(read_documents(spark, data_dir), tokenizer_dir)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and report the bytes and spans removed per document."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["first"],
    )
    return remove_repeats(read_documents(spark, data_dir), min_length=200).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability that each document is of good quality and whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    score = quality_classifier(docs, data_dir).score()
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in at least ten documents and report the number dropped per document."""
    n_lines = F.size(F.split(text_or_empty(), "\n")).cast("long").alias("n_lines")
    docs = read_documents(spark, data_dir).select("doc_id", "text", n_lines)
    return drop_frequent_lines(
        docs, min_documents=10, min_length=1, dropped="dropped"
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most probable segmentation under a 32,000-piece SentencePiece model."""
    vocabulary = Vocabulary.from_sentencepiece(
        _tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_documents(spark, data_dir), vocabulary)


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, including self-matches, using every 20th document's full text as a query."""
    docs = read_documents(spark, data_dir)
    queries = docs.filter(F.col("doc_id") % 20 == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return SearchIndex.build(docs).search(queries, k=10)
