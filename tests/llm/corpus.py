"""Small corpora that are made up for the tests."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.scratch import create_literal_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key_id key_hash data id size length position positions target lot document docs notes dropped lines line_hash "
    "batch spans kept score value rank root tile component_id sequence_id source_hash"
).split()

ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ré su tan vo wei ñu pel dra is".split()
    word_ids = (int(20_000 ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a corpus from (doc_id, text[, source]) rows, adding a string column per name in `CONFLICTING_COLUMNS`."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    docs = create_literal_df(
        spark, rows_with_source, "doc_id bigint, text string, source string"
    ).coalesce(partitions)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, special characters, duplicates and min/max ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Two WORDS"),
        (6, "É é 漢字 😀\x00 it's  a b.\n\n  End, <|endoftext|> 3.5 ▁x"),
        (7, generate_text(1, 30_000)),
        (8, "z" * 9_000),
        (9, generate_text(2, 80)),
        (9, generate_text(2, 80)),
        (None, generate_text(3, 80)),
        (None, generate_text(4, 80)),
        (None, None),
        (-(2**63), generate_text(5, 60)),
        (2**63 - 1, generate_text(6, 60)),
    ]


def read_document_rows(data_dir: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `tests.compare.collect_sorted`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
