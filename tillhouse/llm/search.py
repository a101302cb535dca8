"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes its input documents into shards of bounded size, so building the index requires no shuffle.
Queries are indexed the same way, in blocks. Each block stores the corpus-wide document frequencies of its terms, so a
document's score does not depend on its shard. A task evaluates one block against a series of shards using
`tillhouse.llm.wand`, carrying its pruning thresholds across shards, and the top hits of all tasks are then merged.
Queries are deduplicated by text, so each distinct text is searched only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import utf8
from tillhouse.llm.wand import SCORE_SCALE, PostingLists, QueryBatch
from tillhouse.operators.dedupe import top_n_per_key
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import (
    materialize,
    release,
    replace_materialized,
    row_count,
)

SHARD_BYTES = 18 * 2**20
QUERY_BATCH_BYTES = 24 * 2**20
MAX_SHARD_DOCUMENTS = 2**16

RANKING_ORDER = ["units DESC", "doc_id"]

SHARD_SCHEMA = "ids array<bigint>, lengths array<bigint>, terms array<bigint>, frequencies array<int>, rows binary, counts binary"

# Each shard is one large row. Parquet must check its buffer size after every row, or it would put 100 in a row group.
ONE_SHARD_PER_ROW_GROUP = {
    "parquet.block.size": str(2**20),
    "parquet.page.size.row.check.min": "1",
}


def _build_inverted_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build one inverted index shard from a batch of texts, sorted by size to keep the block-max bounds tight."""
    batch = batch.take(
        np.argsort(np.diff(arrays.to_ragged_bytes(batch["data"])[1]), kind="stable")
    )
    hashes = []
    frequencies = []
    rows = []
    counts = []
    lengths = []
    row_offset = 0
    for texts in arrays.slice_batches([batch]):
        words, offsets = arrays.words(texts["data"], arrays.ALPHANUMERIC_OR_NOT_ASCII)
        unique_hashes, indices = arrays.hash_strings(words)
        row_indices = np.repeat(
            np.arange(row_offset, row_offset + len(texts)), np.diff(offsets)
        )
        postings, term_counts = np.unique(
            indices.astype(np.int64) << 16 | row_indices, return_counts=True
        )
        hashes.append(unique_hashes.view(np.int64))
        frequencies.append(np.bincount(postings >> 16))
        rows.append(postings.astype("<u2"))
        counts.append(
            term_counts.astype(np.min_scalar_type(term_counts.max(initial=0)))
        )
        lengths.append(np.diff(offsets))
        row_offset += len(texts)
    hashes, offsets = np.concatenate(hashes), arrays.lengths_to_offsets(
        np.concatenate(frequencies)
    )
    order = np.argsort(hashes, kind="stable")
    term_starts = np.flatnonzero(arrays.is_run_start(hashes[order]))

    def serialize_by_term(chunks: list[np.ndarray]) -> pa.Array:
        return pa.array(
            [
                arrays.to_ragged_bytes(
                    arrays.to_binary_array(np.concatenate(chunks), offsets).take(order)
                )[0].tobytes()
            ]
        )

    return pa.record_batch(
        {
            "ids": pa.array([batch["id"].to_numpy()]),
            "lengths": pa.array([np.concatenate(lengths)]),
            "terms": pa.array([hashes[order[term_starts]]]),
            "frequencies": pa.array(
                [np.add.reduceat(np.diff(offsets)[order], term_starts).astype(np.int32)]
            ),
            "rows": serialize_by_term(rows),
            "counts": serialize_by_term(counts),
        }
    )


def _build_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, arrays.group_batches(batches, shard_bytes)):
            for start in range(0, len(batch), MAX_SHARD_DOCUMENTS):
                yield _build_inverted_shard(batch.slice(start, MAX_SHARD_DOCUMENTS))

    return texts.mapInArrow(index_partition, SHARD_SCHEMA)


def _select_text_bytes(df: DataFrame, id_column: str) -> DataFrame:
    return df.filter(F.isnotnull(id_column)).select(
        F.col(id_column).cast("long").alias("id"), utf8().alias("data")
    )


def _deduplicate_queries(queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the distinct query texts with surrogate ids, and the (query_id, text_id) mapping."""
    hashed_queries = materialize(
        _select_text_bytes(queries, "query_id").withColumn(
            "digest", F.unhex(F.sha2("data", 256))
        )
    )
    texts = materialize(
        hashed_queries.drop("id")
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    query_to_text = hashed_queries.selectExpr("id AS query_id", "digest").distinct()
    query_to_text = join_lookup(
        query_to_text, texts.selectExpr("digest", "id AS text_id"), "digest"
    ).drop("digest")
    return texts, replace_materialized(hashed_queries, query_to_text)


def _decode_shard(shard: pa.StructScalar) -> PostingLists:
    ids, lengths, terms, frequencies = (
        shard[name].values.to_numpy()
        for name in ("ids", "lengths", "terms", "frequencies")
    )
    rows = np.frombuffer(shard["rows"].as_buffer(), "<u2")
    counts = shard["counts"].as_buffer()
    # Counts use the narrowest integer type that fits the shard's largest count.
    byte_width = max(1, len(counts) // max(1, len(rows)))
    return PostingLists(
        ids, lengths, terms, frequencies, rows, np.frombuffer(counts, f"<u{byte_width}")
    )


def series_per_block(num_blocks: int, num_cores: int) -> int:
    """Return the fewest shard series per query block that keep the cores busy, since longer series prune better."""
    num_series = -(-2 * num_cores // num_blocks)
    while -(num_blocks * num_series) % num_cores > num_blocks * num_series / 10:
        num_series += 1
    return num_series


@dataclass(frozen=True)
class SearchIndex:
    """Inverted index whose `shards` can be written with `ONE_SHARD_PER_ROW_GROUP` and unioned across indexes.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are identified by their
    64-bit hashes.
    """

    shards: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Self:
        """Index all rows with a non-null id. Null texts, empty texts and duplicate rows each count as a document."""
        return cls(
            materialize(
                _build_shards(_select_text_bytes(docs, "doc_id"), shard_bytes),
                options=ONE_SHARD_PER_ROW_GROUP,
            )
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_bytes: int = QUERY_BATCH_BYTES,
    ) -> DataFrame:
        """Return the top `k` documents for each row of `queries` (query_id, text) as (query_id, rank, doc_id, score).

        Each distinct query term adds idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length)), with
        idf = ln(1 + (N - df + 0.5) / (df + 0.5)), rounded up to six decimals so that sums and ties are exact. Ranks
        start at 1 and ties go to the smaller doc_id. A hit must share a term with the query, so queries without terms
        return no rows, as do those with a null id. Queries with the same id share one ranking. Shard and block sizes
        do not affect the result.
        """
        total_length = F.aggregate(
            "lengths", F.lit(0).cast("long"), lambda total, length: total + length
        )
        num_docs, num_words = self.shards.agg(
            F.sum(F.size("ids")), F.sum(total_length)
        ).first()
        mean_length = num_words / num_docs if num_words else 1.0

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pairs = (
                pair
                for batch in batches
                for pair in zip(batch["block"], batch["shard"])
            )
            for _, block_pairs in groupby(
                pairs, lambda pair: pair[0]["number"].as_py()
            ):
                query_batch = None
                for block, shard in block_pairs:
                    if query_batch is None:
                        doc_frequencies = block["found_in"].values.to_numpy()
                        idf = np.log1p(
                            (num_docs - doc_frequencies + 0.5) / (doc_frequencies + 0.5)
                        )
                        query_batch = QueryBatch(_decode_shard(block), idf, k)
                    query_batch.visit(_decode_shard(shard), k1, b, mean_length)
                yield query_batch.hits()

        texts, query_to_text = _deduplicate_queries(queries)
        blocks = self._query_blocks(texts.select("id", "data"), block_bytes)
        release(texts)
        num_blocks = max(row_count(blocks), 1)
        num_series = series_per_block(
            num_blocks, self.shards.sparkSession.sparkContext.defaultParallelism
        )
        shards = self.shards.coalesce(num_series).select(F.struct("*").alias("shard"))
        partitioned_blocks = blocks.repartitionByRange(num_blocks, "number").select(
            F.struct("*").alias("block")
        )
        # Cross join blocks and shards. Tasks read their shards from storage; the index is never shuffled or broadcast.
        shard_block_pairs = shards.join(partitioned_blocks.hint("shuffle_replicate_nl"))
        hits = shard_block_pairs.mapInArrow(
            search_partition, "query_id bigint, doc_id bigint, units bigint"
        )
        top_hits = top_n_per_key(
            hits.withColumnRenamed("query_id", "text_id"),
            ["text_id"],
            RANKING_ORDER,
            k,
            "rank",
        )
        ranked = top_n_per_key(
            join_lookup(query_to_text, top_hits.drop("rank"), "text_id"),
            ["query_id"],
            RANKING_ORDER,
            k,
            "rank",
        )
        return ranked.select(
            "query_id", "rank", "doc_id", (F.col("units") / SCORE_SCALE).alias("score")
        )

    def _query_blocks(self, texts: DataFrame, block_bytes: int) -> DataFrame:
        """Index queries into blocks, each with an id (`number`) and its terms' document frequencies (`found_in`)."""
        num_partitions = (
            texts.agg(F.sum(F.length("data"))).first()[0] or 0
        ) // block_bytes + 1
        blocks = _build_shards(
            texts.repartition(num_partitions), 2 * block_bytes
        ).withColumn("counts", F.lit(b""))
        blocks = materialize(
            blocks.withColumn("number", F.monotonically_increasing_id())
        )
        shard_frequencies = self.shards.select(
            F.inline(F.arrays_zip("terms", "frequencies")).alias("term", "frequency")
        )
        corpus_frequencies = shard_frequencies.groupBy("term").agg(
            F.sum("frequency").alias("documents")
        )
        query_terms = join_lookup(
            blocks.select("number", F.explode("terms").alias("term")),
            corpus_frequencies,
            "term",
            "left",
        )
        sorted_terms = F.sort_array(
            F.collect_list(
                F.struct("term", F.zeroifnull("documents").alias("documents"))
            )
        )
        with_frequencies = blocks.join(
            query_terms.groupBy("number").agg(
                sorted_terms["documents"].alias("found_in")
            ),
            "number",
        )
        return replace_materialized(blocks, with_frequencies)
