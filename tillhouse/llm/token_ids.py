"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm import arrays
from tillhouse.llm.documents import utf8

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ID_TYPE = np.dtype("<u4")
WORDS_PER_CALL = 500

# ASCII letters and digits, plus the UTF-8 lead bytes that never start a whitespace character.
_WORD_START_MASK = arrays.ASCII_ALPHANUMERIC | np.isin(
    np.arange(256), [*range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

# A space or newline, then Latin, Greek or Cyrillic letters. Covers most words; the pre-tokenizer does not split them.
PLAIN_WORD = "^[ \n][A-Za-zÀ-ÖØ-öø-žΑ-ΡΣ-ώЀ-џ]+$"


def _is_word_boundary(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark where the byte-level pre-tokenizer always splits: a space or newline before a word, a period or comma after."""
    is_boundary = np.zeros(len(data), bool)
    whitespace_positions = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    is_boundary[whitespace_positions] = _WORD_START_MASK[data[whitespace_positions + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = arrays.ASCII_ALPHANUMERIC[
        data[before_punctuation]
    ]
    # Never split at a text's last byte, since the next byte belongs to a different text.
    is_boundary[bounds[bounds > 0] - 1] = False
    return is_boundary


def _splits_at_words(config: dict) -> bool:
    """Return whether splitting a text at `_is_word_boundary` before encoding leaves its token ids unchanged."""
    pre_tokenizer = config["pre_tokenizer"] or {}

    def is_never_split(token: dict) -> bool:
        data = np.frombuffer(f" {token['content']}x".encode(), np.uint8)
        is_plain = token["content"].isascii() and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return is_plain and not _is_word_boundary(data, np.array([0, len(data)])).any()

    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not (
            config["model"].get("end_of_word_suffix")
            or config["model"].get("continuing_subword_prefix")
        )
        and all(map(is_never_split, config["added_tokens"]))
    )


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a byte-level BPE model whose ids follow its merge order; otherwise return None."""
    model = config["model"]
    merged = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model.get("merges", [])
    ]
    # Printable bytes map to themselves; the others map to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_by_codepoint = dict(enumerate(sorted({*range(256)} - {*printable}), 256))
    tokens = [*map(chr, [*printable, *byte_by_codepoint]), *merged]
    if (
        not merged
        or model.get("dropout")
        or list(map(model["vocab"].get, tokens)) != list(range(len(tokens)))
    ):
        return None
    return {
        token.translate(byte_by_codepoint).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }


class _Encoder:
    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        """If `ranks` is given, plain words are encoded with tiktoken, which gives the same ids in a third of the time."""
        self.merger = ranks and tiktoken.Encoding(
            "", pat_str=" ?[^ \n]+|\n", mergeable_ranks=ranks, special_tokens={}
        )
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        # Byte-level tokens use one character per byte.
        self.token_bytes = np.array([len(token or "") for token in tokens])

    def _ids(self, text: str | list[str]) -> np.ndarray:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return np.array(
            self.tokenizer.encode_batch_fast([text], **options)[0].ids, ID_TYPE
        )

    def _ids_of_any(self, words: pa.Array) -> np.ndarray:
        """Encode arbitrary words, concatenating those the tokenizer would separate anyway, which is twice as fast."""
        data, bounds = arrays.to_ragged_bytes(words)
        can_concat = np.concatenate(
            [[False], _is_word_boundary(data, bounds)[bounds[1:-1]], [False]]
        )
        return self._ids(
            arrays.to_binary_array(data, bounds[~can_concat])
            .cast(pa.large_string())
            .to_pylist()
        )

    def _ids_of_plain(self, words: pa.Array) -> np.ndarray:
        return np.array(
            self.merger.encode_ordinary(
                arrays.to_ragged_bytes(words)[0].tobytes().decode()
            ),
            ID_TYPE,
        )

    def _ids_of_each(
        self, words: pa.Array, encode: Callable[[pa.Array], np.ndarray]
    ) -> Iterator[pa.Array]:
        for start in range(0, len(words), WORDS_PER_CALL):
            ids = encode(word_batch := words.slice(start, WORDS_PER_CALL))
            yield arrays.to_binary_array(
                ids,
                arrays.lengths_to_offsets(self.token_bytes[ids]).searchsorted(
                    arrays.to_ragged_bytes(word_batch)[1]
                ),
            )

    def by_texts(
        self, batches: list[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode whole texts, yielding each batch with its flattened token ids and per-text offsets."""
        for batch in batches:
            ids = [
                self._ids(text.decode(errors="replace"))
                for text in batch["data"].to_pylist()
            ]
            yield batch, np.concatenate(ids), arrays.lengths_to_offsets(
                np.array([len(text_ids) for text_ids in ids])
            )

    def by_words(
        self, batches: list[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield the same output as `by_texts`, several times faster, by encoding each distinct word only once."""
        chunks = arrays.DeduplicatedChunks(batches, _is_word_boundary)
        words = chunks.distinct
        is_plain = np.array(
            pc.match_substring_regex(words.cast(pa.large_string()), PLAIN_WORD)
        ) & bool(self.merger)
        encoded = [
            *self._ids_of_each(words.filter(is_plain), self._ids_of_plain),
            *self._ids_of_each(words.filter(~is_plain), self._ids_of_any),
        ]
        positions = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        ids_by_word = (
            pa.chunked_array(encoded, pa.large_binary())
            .combine_chunks()
            .take(positions)
        )
        for batch, indices, bounds in chunks:
            data, byte_bounds = arrays.to_ragged_bytes(ids_by_word.take(indices))
            yield batch, data.view(ID_TYPE), byte_bounds[bounds] // ID_TYPE.itemsize


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(bounds)
    piece_counts = -(-doc_lengths // max_length)
    rows = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = arrays.index_in_run(rows)
    ends = doc_lengths[rows] - (piece_counts[rows] - 1 - piece_indices) * max_length
    starts = np.maximum(ends - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": arrays.to_binary_array(
                ids, arrays.lengths_to_offsets(ends - starts)
            ).cast(pa.binary()),
        }
    )


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return one row per piece: doc_id, piece (zero-based), start (token offset in the document), length and `ids`.

    Each text is encoded using a `tokenizers` file, without adding special tokens, and `end_id` is appended. Documents
    with more than `max_length` ids are split into full-length pieces, except that the first may be shorter. `ids` holds
    little-endian unsigned 32-bit integers. The file is read once, by the application, and sent to the executors.

    A null or empty text yields one piece containing only `end_id`. Null ids and duplicate rows are processed normally.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    encode, ranks = (
        (_Encoder.by_words, _merge_ranks(config))
        if _splits_at_words(config)
        else (_Encoder.by_texts, None)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch_group in arrays.group_batches(batches):
            encoder = encoder or _Encoder(tokenizer_json, ranks)
            for batch, ids, bounds in encode(encoder, batch_group):
                ids_with_eos = np.insert(ids, bounds[1:], end_id)
                yield _split_into_pieces(
                    batch["doc_id"],
                    ids_with_eos,
                    bounds + np.arange(len(bounds)),
                    max_length,
                )

    texts = docs.select(
        F.col("doc_id").cast("long"), utf8(F.make_valid_utf8("text")).alias("data")
    )
    return texts.mapInArrow(tokenize_partition, PIECES_SCHEMA)
