import random
import re

import numpy as np
import pytest

from tests.compare import assert_same_rows, connect, collect_sorted
from tests.llm.corpus import (
    alphanumeric_words,
    edge_case_rows,
    create_documents_df,
    sort_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.licenses import compile_template, scan_licenses

# Synthetic license notices based on the standard wording.
BSD = """ * Redistribution and use in source and binary forms, with or without modification, are permitted
 * provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
 *    following disclaimer.
 * - Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
"""
THIRD_CLAUSE = """3. Neither the name of Example Widgets Ltd nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission. """
NOTICES = {
    "Released under the MIT License.": {"mit"},
    "MIT\nlicense, apache-LICENSE": {"mit", "apache"},
    "Licensed under the Apache License, Version 2.0.": {"apache", "apache-2.0"},
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
    "version 2 of the License": {"gpl", "gpl-2.0"},
    "under the GNU Lesser General Public Licence v3": {"lgpl-3.0"},
    "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
    "// SPDX-License-Identifier: BSD-3-Clause": {"bsd-3-clause"},
    BSD + "THIS SOFTWARE IS PROVIDED": {"bsd-2-clause"},
    BSD + THIRD_CLAUSE + "THIS SOFTWARE IS PROVIDED": {"bsd-3-clause"},
    BSD.replace("must retain", "need not retain") + THIRD_CLAUSE: set(),
    "submit licenses, mité license, ends with MIT": set(),
    "license starts the next text": set(),
}


def test_plain_license_names_in_sample_data_match_reference_sql(spark, data_sets):
    expected = (
        connect(data_sets["sf0.01"])
        .sql(queries.sql_for("plain_license_names"))
        .to_arrow_table()
    )
    result = queries.license_scan(spark, data_sets["sf0.01"]).toArrow()
    assert_same_rows(result.select(expected.column_names), expected)
    for row in result.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 < row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_mandatory_wording_must_match_exactly(spark):
    scanned_df = scan_licenses(
        create_documents_df(spark, enumerate(NOTICES), partitions=1)
    )
    assert [
        set(labels)
        for _, labels in collect_sorted(scanned_df, "doc_id", "matches.label")
    ] == list(NOTICES.values())


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (20, "x " * 600_000 + "MIT license")]
    expected = [
        (doc_id, len(alphanumeric_words(text)), [600_000] * (doc_id == 20))
        for doc_id, text in rows
    ]
    assert collect_sorted(
        scan_licenses(create_documents_df(spark, rows)),
        "doc_id",
        "n_words",
        "matches.start",
    ) == sort_rows(expected)
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "markup, pattern",
    [
        ("a b", "ab"),
        ("a [b [c]] a", "a(b(c)?)?a"),
        ("a <x:3> b [a]", "a.{0,3}b(a)?"),
        ("b (a | c c | ) [<x:2> (a | b)] c", "b(a|cc|)(.{0,2}(a|b))?c"),
        ("c [a | b b] <x:1>", "c(a|bb)?.?"),
    ],
)
def test_automaton_matches_equivalent_regex(markup, pattern):
    rng, vocabulary = random.Random(1), {}
    automaton = compile_template(markup, vocabulary)
    texts = ["".join(rng.choices("abcd", k=rng.randrange(12))) for _ in range(300)]
    offsets = np.cumsum([0, *map(len, texts)])
    expected = {
        offset + start: offset + end
        for text, offset in zip(texts, offsets)
        for start in range(len(text))
        for end in range(len(text) + 1)
        if re.fullmatch(pattern, text[start:end])
    }
    word_ids = np.array(
        [vocabulary.get(letter.encode(), -1) for letter in "".join(texts)]
    )
    assert expected and dict(automaton.longest_matches(word_ids, offsets)) == expected


@pytest.mark.parametrize(
    "markup", ["", "[a] b", "<x:2> a", "a [b", "a b)", "a (b]", "a | b"]
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        compile_template(markup, {})
