"""Text column expressions and helpers for joining annotations back to their documents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import MAX_BROADCAST_KEYS
from tillhouse.sources.scratch import row_count

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Composite key that identifies a document even with null or duplicate ids: rows with the same key have the same text.
DOCUMENT_KEY = ["key_id", "key_hash"]

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 2 MB, unless a limit is already configured.

    This does not affect results. With Spark's default, each task uses hundreds of megabytes of off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "2m")


def key_columns() -> list[Column]:
    """Derive the `DOCUMENT_KEY` columns from `doc_id` and `text`. They are never null."""
    return [
        F.coalesce("doc_id", F.lit(-1)).cast("long").alias("key_id"),
        F.xxhash64("text").alias("key_hash"),
    ]


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def utf8(text: Column | str = "text") -> Column:
    return text_or_empty(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _join_on_text_hash(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    hashes = F.broadcast(annotations.select("key_hash").alias("notes"))
    return docs.join(hashes, F.xxhash64("text") == F.col("notes.key_hash"), how)


def prefilter_annotated(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Prefilter `docs` without a shuffle, keeping at least those whose key is in the materialized `annotations`."""
    return (
        _join_on_text_hash(docs, annotations, "left_semi")
        if row_count(annotations) <= MAX_BROADCAST_KEYS
        else docs
    )


def with_annotation(
    docs: DataFrame, annotations: DataFrame, col_name: str
) -> DataFrame:
    """Left-join `col_name` onto `docs` from the materialized `annotations`, which must be unique on `DOCUMENT_KEY`.

    If there are few enough annotations to broadcast their hashes, only documents with a matching hash are shuffled.
    """
    docs = docs.drop(col_name)

    def join_annotations(df: DataFrame) -> DataFrame:
        condition = [
            key_expr == F.col(f"notes.{key_name}")
            for key_expr, key_name in zip(key_columns(), DOCUMENT_KEY)
        ]
        return (
            df.alias("docs")
            .join(annotations.alias("notes"), condition, "left")
            .select("docs.*", f"notes.{col_name}")
        )

    if row_count(annotations) > MAX_BROADCAST_KEYS:
        return join_annotations(docs)
    unmatched_df = _join_on_text_hash(docs, annotations, "left_anti").withColumn(
        col_name, F.lit(None).cast(annotations.schema[col_name].dataType)
    )
    return join_annotations(_join_on_text_hash(docs, annotations, "left_semi")).union(
        unmatched_df
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name
