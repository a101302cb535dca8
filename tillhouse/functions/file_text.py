"""Parse the raw text of CSV and JSON landing files.

Spark's readers need a fixed schema and normalise what they read. Audits and schema inference need
every field in a file, exactly as it was written.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import ISO_DATE

# Numeric formats accepted in CSV fields.
INTEGER = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A[+-]?(?>[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# A CSV field (RFC 4180) and its trailing comma. Spaces may follow a closing quote. An unterminated quote is
# treated as a literal character, so it does not consume subsequent fields.
CSV_QUOTED = r'"(?:[^"]+|"")*+" *'
CSV_FIELD = rf"({CSV_QUOTED}|[^,]*),"

# JSON tokens (RFC 8259). Possessive quantifiers keep matching time linear and stack usage constant.
SPACE = r"[ \t\r\n]*"
JSON_STRING = r'"(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?+(?:[eE][+-]?[0-9]+)?+"
JSON_SCALAR = rf"(?>{JSON_STRING}|{JSON_NUMBER}|true|false|null)"
JSON_MEMBER = rf"(?>{JSON_STRING}{SPACE}:{SPACE}{JSON_SCALAR}{SPACE})"
JSON_OBJECT = rf"(?>\{{{SPACE}(?:{JSON_MEMBER}(?:,{SPACE}{JSON_MEMBER})*+)?+\}}{SPACE})"
JSON_RECORDS = (
    rf"\A{SPACE}\[{SPACE}(?:{JSON_OBJECT}(?:,{SPACE}{JSON_OBJECT})*+)?+\]{SPACE}\z"
)

# A key or value token in already validated JSON, and the delimiters between tokens.
VALID_TOKEN = r'(?>"[^"\\]*(?:\\.[^"\\]*)*+"|[-+.0-9a-zE]+)'
PUNCTUATION = r"[ \t\r\n:,{}\[\]]*"

# Patterns for JSON values that are guaranteed to be compatible with each column type.
VALUE_PATTERNS_BY_TYPE = {
    "string": VALID_TOKEN,
    "bigint": "(?:-?[0-9]{1,18}|null)",
    "double": f"(?:{JSON_NUMBER}|null)",
}


def parse_as_type(text: Column, data_type: str) -> Column:
    """Parse text as a bigint, double, date or string, returning null if it is malformed (`12,50`, `N/D`)."""
    if data_type == "string":
        return text
    pattern = {"bigint": INTEGER, "double": NUMBER, "date": ISO_DATE}[data_type]
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def is_filled(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and control characters."""
    return line.rlike(r"[^\x00-\x20]")


def split_csv_lines(text: Column) -> Column:
    """Split CSV text into non-blank lines, header first. Only LF is treated as a line terminator."""
    return F.filter(F.split(F.regexp_replace(text, "\\A\ufeff", ""), "\n"), is_filled)


def tokenize_csv_line(line: Column) -> Column:
    """Split a CSV line into all its fields, preserving quotes. One trailing CR is stripped as part of the line ending."""
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return F.regexp_extract_all(F.concat(stripped_line, F.lit(",")), F.lit(CSV_FIELD))


def csv_value(token: Column) -> Column:
    """Return the unquoted value of a CSV field, or null if it is empty."""
    is_quoted = token.startswith('"') & token.rlike(rf"\A{CSV_QUOTED}\z")
    unquoted = F.replace(
        F.regexp_replace(token, r'\A"|" *\z', ""), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(is_quoted, unquoted).otherwise(token), F.lit(""))


def parse_csv_header(line: Column) -> Column:
    """Return the field names in a CSV header line."""
    return F.transform(tokenize_csv_line(line), csv_value)


def is_json_records(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON array of flat objects.

    Spark's JSON reader is more permissive: it accepts a single object and ignores content after the array.
    """
    return text.rlike(JSON_RECORDS)


def quote_json_numbers(text: Column) -> Column:
    """Quote JSON numbers so that a parser preserves their original format. `text` must pass `is_json_records`."""
    return F.regexp_replace(
        text, rf'\G((?:[^"0-9-]+|{JSON_STRING})*+)({JSON_NUMBER})', '$1"$2"'
    )


def split_json_chunks(
    text: Column, max_members: int, known_types: Mapping[str, str] | None = None
) -> Column:
    """Split text that passes `is_json_records` into chunks of at most `max_members` key-value pairs.

    `known_types` maps field names to types. Pairs that unambiguously match a known name and its type are skipped.
    """
    simple_fields = {
        name: data_type
        for name, data_type in (known_types or {}).items()
        if re.fullmatch("[A-Za-z0-9_]+", name)
    }
    member_patterns = [
        f'"(?:{names})"{SPACE}:{SPACE}{value_pattern}'
        for data_type, value_pattern in VALUE_PATTERNS_BY_TYPE.items()
        if (
            names := "|".join(
                name for name in simple_fields if simple_fields[name] == data_type
            )
        )
    ]
    if member_patterns:
        known_member = f"(?>(?:{'|'.join(member_patterns)}){SPACE}[,}}]{PUNCTUATION})"
        other_member = f"(?>(?!{known_member}){VALID_TOKEN}{PUNCTUATION}{VALID_TOKEN}{PUNCTUATION})"
        return F.regexp_extract_all(
            text,
            F.lit(
                rf"\G{PUNCTUATION}{known_member}*+({other_member}{{0,{max_members}}}+)"
            ),
            1,
        )
    return F.regexp_extract_all(
        text, F.lit(rf"(?:{VALID_TOKEN}{PUNCTUATION}){{2,{2 * max_members}}}+"), 0
    )


def extract_json_members(chunk: Column) -> Column:
    """Extract all raw (key, token) pairs from a chunk produced by `split_json_chunks`."""
    member_pattern = F.lit(f"({VALID_TOKEN}){PUNCTUATION}({VALID_TOKEN}){PUNCTUATION}")
    keys, tokens = (
        F.regexp_extract_all(chunk, member_pattern, group) for group in (1, 2)
    )
    return F.arrays_zip(keys.alias("key"), tokens.alias("token"))


def decode_json_token(token: Column) -> Column:
    """Decode a JSON token to text: unquote and unescape strings, map null to SQL NULL, and leave the rest unchanged."""
    return (
        F.when(~token.startswith('"'), F.nullif(token, F.lit("null")))
        .when(token.contains("\\"), F.get_json_object(token, "$"))
        .otherwise(F.substr(token, F.lit(2), F.length(token) - 2))
    )
