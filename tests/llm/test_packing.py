import os
import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.compare import collect_sorted
from tests.llm.corpus import (
    edge_case_rows,
    create_documents_df,
    sort_rows,
    generate_text,
    read_document_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.packing import pack, build_sequences
from tillhouse.llm.token_ids import token_pieces
from tillhouse.sources.scratch import create_literal_df


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_pieces(rows, max_length, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(
            range((len(ids) - 1) % max_length + 1, len(ids) + 1, max_length)
        ):
            start = max(0, end - max_length)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def best_fit_decreasing_bin_count(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def assert_well_packed(assignments, capacity):
    pieces_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(assignments):
        pieces_by_sequence[sequence_id].append((offset, length))
    assert list(pieces_by_sequence) == list(range(len(pieces_by_sequence)))
    for offsets, lengths in (zip(*pieces) for pieces in pieces_by_sequence.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    assert (
        len(pieces_by_sequence)
        <= 1.01
        * best_fit_decreasing_bin_count([row[2] for row in assignments], capacity)
        + 1
    )


def create_pieces_df(spark, lengths):
    rows = [(i // 2, 0, length, "own") for i, length in enumerate(lengths)]
    return create_literal_df(
        spark, rows, "doc_id bigint, piece int, length bigint, id string"
    )


def test_sample_data_is_packed_losslessly_and_efficiently(spark, data_sets):
    rows = collect_sorted(queries.packed_pieces(spark, data_sets["sf0.01"]))
    expected = reference_token_pieces(
        read_document_rows(data_sets["sf0.01"]), 2048, tokenizer_file()
    )
    assert [row[:5] for row in rows] == sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    assert_well_packed([(*row[5:], row[3]) for row in rows], 2048)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(3)
    fragments = [
        *" \n\t\r.,'<a7Zé漢😀  　\u0085\x1c",
        " ",
        " ",
        "'s",
        "the",
        "<|endoftext|>",
        "...",
    ]
    rows = edge_case_rows() + [
        (100 + i, "".join(rng.choices(fragments, k=30))) for i in range(1500)
    ]
    rows += [
        (2000 + i, text)
        for i, text in enumerate(["end\n\n", "Start", "\n", "\n\n", "a"] * 2)
    ]
    actual = collect_sorted(
        token_pieces(
            create_documents_df(spark, rows), tokenizer_file(name), max_length=64
        )
    )
    assert actual == sort_rows(reference_token_pieces(rows, 64, tokenizer_file(name)))


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 7_000 + [51] * 2_500 + [100] * 10,
        [55] + [50] * 300,
        [12] + [10] * 999,
        list(range(1, 101)) * 5,
    ],
    ids=["hot lengths", "halves", "one a little longer", "all lengths"],
)
def test_sequence_count_is_close_to_sequential_best_fit(spark, like_a_cluster, lengths):
    assignments = collect_sorted(
        pack(create_pieces_df(spark, lengths), 100), "sequence_id", "offset", "length"
    )
    assert sorted(length for *_, length in assignments) == sorted(lengths)
    assert_well_packed(assignments, 100)


def test_invalid_lengths_get_null_sequence_id_and_offset(spark):
    packed_df = pack(create_pieces_df(spark, [None, 0, 11, 4, 6]), 10)
    unassigned_rows = [(length, None, None, "own") for length in (None, 0, 11)]
    expected = sort_rows([*unassigned_rows, (6, 0, 0, "own"), (4, 0, 6, "own")])
    assert (
        collect_sorted(packed_df, "length", "sequence_id", "offset", "id") == expected
    )


def test_texts_round_trip_through_packed_sequences(spark):
    rows = [
        (None, "no id"),
        (1, generate_text(1, 9)),
        (1, generate_text(1, 9)),
        (2, None),
        (3, generate_text(2, 10)),
    ]
    packed_df = pack(
        token_pieces(
            create_documents_df(spark, rows),
            tokenizer_file(),
            max_length=64,
            end_id=50256,
        ),
        64,
    )
    decode = Tokenizer.from_file(tokenizer_file()).decode
    decoded_rows = []
    for row in build_sequences(packed_df).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        decoded_rows += [
            (doc_id, decode(ids[:-1].tolist()) or None)
            for doc_id, ids in zip(row.doc_ids, pieces, strict=True)
        ]
    assert sort_rows(decoded_rows) == rows
