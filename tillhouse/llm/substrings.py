"""Remove every repeated substring from a corpus, using suffix arrays over size-bounded shards.

A window is a substring of `min_length` bytes. Sharding is content-defined, so identical windows are always co-located:
a window's anchor (its minimizer) is the smallest hash among its n-grams, and consecutive windows with the same anchor
form a segment. A segment whose anchor occurs nowhere else has no repeats. Identical segments are deduplicated and
counted; if an anchor is left with a single segment, that whole segment is repeated. The remaining segments are sharded
by anchor, and each shard's suffix array identifies the windows that occur more than once.

An anchor in very common text can be skewed, with more distinct segments than fit in a shard. Those segments are
processed recursively with longer n-grams, which distinguish more contexts; at most, the n-gram grows to the full window.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    prefilter_annotated,
    utf8,
    with_annotation,
)
from tillhouse.llm.suffix_arrays import permuted_lcp_array, suffix_array
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.sources.scratch import materialize, replace_materialized

# Sorting a shard takes about sixty times its size in memory.
SHARD_BYTES = 2**20

# Number of windows hashed per batch, small enough for the hashes to stay in the CPU cache.
WINDOWS_PER_BATCH = 2**15

SEGMENT_KEY = ["anchor", "digest"]
KEY_SCHEMA = "key_id bigint, key_hash bigint"
SEGMENTS_SCHEMA = f"{KEY_SCHEMA}, copies bigint, start int, length int, anchor bigint, digest bigint, periodic boolean"


def _anchor_changes(
    data: np.ndarray, min_length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of the windows where the anchor changes, including the first window."""
    positions, anchors = [], []
    for offset in range(0, len(data) - min_length + 1, WINDOWS_PER_BATCH):
        block = data[offset : offset + WINDOWS_PER_BATCH + min_length - 1]
        min_hashes = arrays.ngram_hashes(arrays.BYTE_HASHES.take(block), gram).view(
            np.int64
        )
        covered = 1
        while step := min(covered, min_length - gram + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        changes = np.flatnonzero(arrays.is_run_start(min_hashes))
        positions.append(offset + changes)
        anchors.append(min_hashes[changes])
    is_change = arrays.is_run_start(np.concatenate(anchors))
    return np.concatenate(positions)[is_change], np.concatenate(anchors)[is_change]


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], min_length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield segment metadata for each text, without the bytes. Each window belongs to exactly one segment."""
    max_windows = min_length - gram + 1
    for batch in arrays.slice_batches(batches):
        data, bounds = arrays.to_ragged_bytes(batch["data"])
        if np.diff(bounds).max() < min_length:
            continue
        changes, anchors = _anchor_changes(data, min_length, gram)
        split_points = np.union1d(changes, bounds)
        rows = bounds.searchsorted(split_points[:-1], "right") - 1
        ends = np.minimum(split_points[1:], bounds[rows + 1] - min_length + 1)
        # A recurring n-gram can keep the same anchor for arbitrarily many windows, so split long runs further.
        runs = np.repeat(
            np.arange(len(rows)),
            np.maximum(-((split_points[:-1] - ends) // max_windows), 0),
        )
        starts = split_points[runs] + max_windows * arrays.index_in_run(runs)
        stops = np.minimum(starts + max_windows, ends[runs]) + min_length - 1
        text, source_rows = data.tobytes(), rows[runs]
        segments = [
            text[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        columns = {
            name: batch[name].take(source_rows) for name in (*DOCUMENT_KEY, "copies")
        } | {
            "start": (starts - bounds[source_rows]).astype(np.int32),
            "length": (stops - starts).astype(np.int32),
            "anchor": anchors[changes.searchsorted(starts, "right") - 1],
            "digest": np.fromiter(
                map(xxhash.xxh3_64_intdigest, segments), np.uint64
            ).view(np.int64),
            # Every window in a segment contains the first window's last n-gram, so it recurs if two windows are equal.
            "periodic": [
                segment.find(shared_gram := segment[max_windows - 1 : min_length])
                != segment.rfind(shared_gram)
                for segment in segments
            ],
        }
        yield pa.record_batch(columns)


def _repeats_in_shard(shard: pa.Table, min_length: int) -> pa.Table:
    """Return the spans covered by repeated windows in each segment. Each `data` value must end with a separator byte."""
    data, bounds = arrays.to_ragged_bytes(shard["data"].combine_chunks())
    window_counts = np.diff(bounds) - min_length
    occurrences = np.zeros(len(data), np.int8)
    occurrences[arrays.concat_ranges(bounds[:-1], window_counts)] = np.repeat(
        np.minimum(shard["copies"].to_numpy(), 2), window_counts
    )
    order = suffix_array(data)
    is_group_start = permuted_lcp_array(data, order)[order] < min_length
    group_ids = np.cumsum(is_group_start)
    sorted_counts = occurrences[order]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[
        order[
            (np.bincount(group_ids, sorted_counts) > 1)[group_ids] & (sorted_counts > 0)
        ]
    ] = True
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    rows = bounds.searchsorted(starts, "right") - 1
    return pa.table(
        {
            "key_id": shard["key_id"].take(rows),
            "key_hash": shard["key_hash"].take(rows),
            "first": (starts - bounds[rows]).astype(np.int32),
            "end": (ends - 1 + min_length - bounds[rows]).astype(np.int32),
        }
    )


def _extract_segment_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract each text's `segments` into separate text rows, keyed by anchor and digest."""
    for batch in arrays.slice_batches(batches):
        data, bounds = arrays.to_ragged_bytes(batch["data"])
        anchors, digests, copies, starts, lengths = (
            batch["segments"].flatten().flatten()
        )
        offsets = (
            np.repeat(bounds[:-1], batch["segments"].value_lengths())
            + starts.to_numpy()
        )
        text = data.tobytes()
        segments = [
            text[start:end]
            for start, end in zip(
                offsets.tolist(), (offsets + lengths.to_numpy()).tolist()
            )
        ]
        yield pa.record_batch(
            {"key_id": anchors, "key_hash": digests, "copies": copies, "data": segments}
        )


def _shared_segments(texts: DataFrame, min_length: int, gram: int) -> DataFrame:
    """Return the candidate segments that may contain a repeated window."""
    segments = materialize(
        texts.mapInArrow(
            partial(_split_into_segments, min_length=min_length, gram=gram),
            SEGMENTS_SCHEMA,
        )
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.expr("sum(copies + int(periodic)) AS uses")
    )
    return replace_materialized(
        segments,
        join_lookup(
            segments,
            anchor_counts.filter("uses > 1").hint("shuffle_hash"),
            "anchor",
            "left_semi",
        ),
    )


def _distinct_segments(candidates: DataFrame, max_anchor_bytes: float) -> DataFrame:
    """Deduplicate segments, keeping a copy count, one location and the anchor's `kind`: alone, usual or crowded (skewed)."""
    example = F.min(F.struct(*DOCUMENT_KEY, "start", "length", "periodic")).alias(
        "example"
    )
    deduplicated = candidates.groupBy(*SEGMENT_KEY).agg(
        F.sum("copies").alias("copies"), example
    )
    deduplicated = materialize(deduplicated.select(*SEGMENT_KEY, "copies", "example.*"))
    kind = F.when(F.expr("sum(1 + int(periodic)) = 1"), "alone").when(
        F.sum("length") > max_anchor_bytes, "crowded"
    )
    anchor_kinds = deduplicated.groupBy("anchor").agg(
        kind.otherwise("usual").alias("kind")
    )
    return replace_materialized(
        deduplicated, join_lookup(deduplicated, anchor_kinds, "anchor")
    )


def _find_repeated_spans(
    texts: DataFrame,
    prefilter_texts: Callable[[DataFrame], DataFrame],
    min_length: int,
    gram: int,
    shard_bytes: int,
) -> DataFrame:
    """Return possibly overlapping spans (`DOCUMENT_KEY`, first, end) that cover the repeated windows in `texts`.

    `texts` has the columns (`DOCUMENT_KEY`, copies, data). `prefilter_texts` takes a materialized DataFrame of keys and
    returns a subset of `texts` that includes at least those keys.
    """
    candidates = _shared_segments(texts, min_length, gram)
    distinct = _distinct_segments(
        candidates, shard_bytes if gram < min_length else math.inf
    )
    bytes_by_kind = dict(distinct.groupBy("kind").sum("length").collect())

    def load_segment_texts(kind: str) -> DataFrame:
        segment_list = F.collect_list(
            F.struct(*SEGMENT_KEY, "copies", "start", "length")
        ).alias("segments")
        segments_by_doc = materialize(
            distinct.filter(F.col("kind") == kind)
            .groupBy(*DOCUMENT_KEY)
            .agg(segment_list)
        )
        joined = (
            prefilter_texts(segments_by_doc)
            .join(segments_by_doc, DOCUMENT_KEY)
            .select("data", "segments")
        )
        return joined.mapInArrow(
            _extract_segment_texts, f"{KEY_SCHEMA}, copies bigint, data binary"
        )

    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        return _repeats_in_shard(shard, min_length)

    span_dfs = [
        distinct.filter("kind = 'alone'")
        .selectExpr(*SEGMENT_KEY, "0", "length")
        .toDF(*DOCUMENT_KEY, "first", "end")
    ]
    if "crowded" in bytes_by_kind:
        skewed = materialize(load_segment_texts("crowded"))
        span_dfs.append(
            _find_repeated_spans(
                skewed,
                lambda _: skewed,
                min_length,
                min_length - (min_length - gram) // 8,
                shard_bytes,
            )
        )
    if "usual" in bytes_by_kind:
        shard_id = F.pmod(
            F.xxhash64("key_id"), F.lit(bytes_by_kind["usual"] // shard_bytes + 1)
        )
        sharded = load_segment_texts("usual").withColumns(
            {"data": F.expr("concat(data, X'FF')"), "shard": shard_id}
        )
        span_dfs.append(
            sharded.groupBy("shard").applyInArrow(
                find_shard_repeats, f"{KEY_SCHEMA}, first int, end int"
            )
        )
    spans = replace_materialized(
        distinct, union_all(span_dfs).toDF(*SEGMENT_KEY, "first", "end")
    )
    return join_lookup(candidates, spans, SEGMENT_KEY).selectExpr(
        *DOCUMENT_KEY, "start + first AS first", "start + end AS end"
    )


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        *key_columns(), F.lit(1).cast("long").alias("copies"), utf8().alias("data")
    )


def repeated_spans(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return (`DOCUMENT_KEY`, spans) for documents with repeats. Spans are sorted, maximal (first, end) byte ranges."""
    gram = max(1, min_length // 4)
    span_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _find_repeated_spans(
            _select_text_bytes(docs),
            lambda keys: _select_text_bytes(prefilter_annotated(docs, keys)),
            min_length,
            gram,
            shard_bytes,
        )
        .withColumn(
            "opens", F.coalesce(F.col("first") > prev_max_end, F.lit(True)).cast("int")
        )
        .withColumn("run", F.sum("opens").over(span_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            F.struct(F.min("first").alias("first"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def remove_repeats(
    docs: DataFrame, min_length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return doc_id, n_bytes, the removed UTF-8 byte `spans` (first, end) and the `kept` bytes for each row.

    A byte is removed if it lies in a window that also occurs at another position, in any document, overlapping or not.
    All occurrences are removed, and a span may split a character. Windows never cross documents. Nothing is removed
    from a text that is null, empty or shorter than a window. Every row counts as an occurrence regardless of its id, so
    duplicate rows have their text removed. Other columns are ignored, and `shard_bytes` does not affect the result.
    """
    docs = docs.select("doc_id", "text")
    annotated = with_annotation(
        docs, materialize(repeated_spans(docs, min_length, shard_bytes)), "spans"
    )
    # Casts between binary and string do not validate the encoding, so `array_join` can concatenate the remaining ranges.
    remove_spans_sql = (
        "transform(array(binary(text)), data -> array_join(zip_with("
        "array_prepend(spans.end, 0), array_append(spans.first, length(data)), "
        "(first, end) -> string(substr(data, first + 1, end - first))), ''))[0]"
    )
    return annotated.select(
        "doc_id",
        F.length(utf8()).cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        utf8(
            F.when(F.isnull("spans"), F.col("text")).otherwise(F.expr(remove_spans_sql))
        ).alias("kept"),
    )
