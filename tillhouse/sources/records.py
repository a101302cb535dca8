"""Parse CSV and JSON files into records and individual values. Shared by Bronze ingestion and the landing reports.

JSON input has one row per file, with its text in `contenido`. CSV input has one row per line; see `tokenize_csv_lines`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import file_text
from tillhouse.model import ENTITIES, Entity, to_ddl
from tillhouse.operators.fanout import spread
from tillhouse.sources.scratch import create_literal_df

# Files are split into chunks of this many CSV lines or JSON members, so that large files are processed in parallel.
CHUNK_SIZE = 1000

# Candidate types for inference, narrowest first. Fields that match none of them are strings.
INFERRED_TYPES = ("bigint", "double", "date")


class Field(NamedTuple):
    """Maps a source field to its target column. Matched by `position` in a CSV line if set, otherwise by name."""

    name: str
    data_type: str
    column: str
    position: int | None = None


def get_declared_fields(entity: Entity) -> list[Field]:
    return [
        Field(name, data_type, name, position if entity.file_format == "csv" else None)
        for position, (name, data_type) in enumerate(entity.fields.items())
    ]


def has_format(file_format: str) -> Column:
    """Return a predicate for whether the entity in the `entidad` column uses `file_format` (`csv` or `json`)."""
    return F.col("entidad").isin(
        [entity.name for entity in ENTITIES if entity.file_format == file_format]
    )


def tokenize_csv_lines(files_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Split the CSV text in `contenido` into one row per line, with `header` (field names), `is_header` and `tokens`."""
    lines_df = files_df.select(
        *keep_cols, file_text.split_csv_lines(F.col("contenido")).alias("lines")
    )
    chunk_starts = F.sequence(F.lit(0), F.size("lines"), F.lit(CHUNK_SIZE))
    chunks = F.transform(
        chunk_starts,
        lambda start: F.struct(start, F.slice("lines", start + 1, CHUNK_SIZE)),
    )
    return (
        lines_df.withColumn("header", file_text.parse_csv_header(F.get("lines", 0)))
        .select(*keep_cols, "header", F.inline(chunks).alias("start", "piece"))
        .transform(spread)
        .select(
            *keep_cols, "header", "start", F.posexplode("piece").alias("offset", "line")
        )
        .withColumns(
            {
                "is_header": F.expr("start + offset = 0"),
                "tokens": file_text.tokenize_csv_line(F.col("line")),
            }
        )
    )


def parse_csv_records(
    lines_df: DataFrame, fields: Sequence[Field], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per record, with columns for `fields` and `keep_cols`. Values of the wrong type become null."""

    def parse_field(field: Field) -> Column:
        header_index = F.array_position("header", field.name).cast("int") - 1
        token = F.get(
            "tokens", header_index if field.position is None else field.position
        )
        return file_text.parse_as_type(
            file_text.csv_value(token), field.data_type
        ).alias(field.column)

    return lines_df.filter("NOT is_header").select(
        *map(parse_field, fields), *keep_cols
    )


def filter_parseable_json(files_df: DataFrame) -> DataFrame:
    """Keep only files that consist of one complete JSON array of flat objects."""
    return files_df.filter(file_text.is_json_records(F.col("contenido")))


def parse_json_records(
    files_df: DataFrame,
    fields: Sequence[Field],
    keep_cols: Sequence[str],
    *,
    all_legible: bool = False,
) -> DataFrame:
    """Like `parse_csv_records`, for JSON. Applies `filter_parseable_json` unless `all_legible` says it already ran."""

    def parse_objects(text: Column, selected_fields: Sequence[Field]) -> Column:
        source_schema, target_schema = (
            {getattr(field, attr): field.data_type for field in selected_fields}
            for attr in ("name", "column")
        )
        parsed = F.from_json(
            text,
            f"array<struct<{to_ddl(source_schema)}>>",
            {"allowNonNumericNumbers": "false"},
        )
        return parsed.cast(f"array<struct<{to_ddl(target_schema)}>>")

    string_fields = [field for field in fields if field.data_type == "string"]
    arrays = {
        "numbers": parse_objects(
            F.col("contenido"),
            [field for field in fields if field.data_type != "string"],
        )
    }
    if string_fields:
        arrays["texts"] = parse_objects(
            file_text.quote_json_numbers(F.col("contenido")), string_fields
        )
    records = F.inline(
        F.arrays_zip(*(array.alias(name) for name, array in arrays.items()))
    )
    records_df = (files_df if all_legible else filter_parseable_json(files_df)).select(
        records, *keep_cols
    )
    return records_df.select(*(f"{name}.*" for name in arrays), *keep_cols).select(
        *(field.column for field in fields), *keep_cols
    )


def parse_records(
    files_df: DataFrame, entity: Entity, keep_cols: Sequence[str]
) -> DataFrame:
    """Parse the file text in `contenido` into records with the entity's declared fields."""
    if entity.file_format == "csv":
        return parse_csv_records(
            tokenize_csv_lines(files_df, keep_cols),
            get_declared_fields(entity),
            keep_cols,
        )
    return parse_json_records(files_df, get_declared_fields(entity), keep_cols)


def extract_csv_values(lines_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode each CSV line into one row per field, with `campo`, `posicion`, `valor` and `literal`.

    `campo` is the header name at that position, or null if there is none. The header line produces rows
    with null values, so that files without records still report their fields. `literal` is the text
    used for type parsing; for CSV, it is the value itself.
    """
    value = F.when(~F.col("is_header"), file_text.csv_value(F.col("token")))
    return (
        lines_df.select(
            *keep_cols,
            "header",
            "is_header",
            F.posexplode("tokens").alias("posicion", "token"),
        )
        .select(
            *keep_cols,
            F.get("header", "posicion").alias("campo"),
            "posicion",
            value.alias("valor"),
        )
        .withColumn("literal", F.col("valor"))
    )


def extract_json_values(
    files_df: DataFrame,
    keep_cols: Sequence[str],
    known_fields: Sequence[Field] = (),
    *,
    share_files: bool = True,
    all_legible: bool = False,
) -> DataFrame:
    """Explode each JSON object into one row per member, with the same columns as `extract_csv_values`.

    Members have no position. `literal` keeps a string's quotes, because "12" is not a number in JSON. With
    `share_files`, each file's chunks are repartitioned across tasks; otherwise no text is shuffled.
    Members that conform to one of the `known_fields` may be skipped, which is much cheaper than exploding them.
    """
    text = F.col("contenido")
    parseable_df = files_df if all_legible else filter_parseable_json(files_df)
    known_types = {field.name: field.data_type for field in known_fields}
    chunks_df = parseable_df.select(
        *keep_cols,
        F.explode(file_text.split_json_chunks(text, CHUNK_SIZE, known_types)).alias(
            "piece"
        ),
    )
    chunks_df = spread(chunks_df) if share_files else chunks_df
    members_df = chunks_df.select(
        *keep_cols, F.inline(file_text.extract_json_members(F.col("piece")))
    )
    return members_df.select(
        *keep_cols,
        file_text.decode_json_token(F.col("key")).alias("campo"),
        F.lit(None).cast("int").alias("posicion"),
        file_text.decode_json_token(F.col("token")).alias("valor"),
        F.col("token").alias("literal"),
    )


def _is_parseable_as(data_type: str) -> Column:
    return file_text.parse_as_type(F.col("literal"), data_type).isNotNull()


def infer_field_types(
    values_df: DataFrame, group_cols: Sequence[str], file_col: str, arrived_at_col: str
) -> DataFrame:
    """Infer `tipo`, the narrowest type that fits all of a field's values, per `group_cols` and `campo`.

    Also returns the value count, the number of files containing the field, their earliest arrival
    time and, for CSV, the field's position. `file_col` and `arrived_at_col` name columns of `values_df`.
    """
    parseable_counts = [
        F.count_if(_is_parseable_as(name)).alias(f"as_{name}")
        for name in INFERRED_TYPES
    ]
    file_stats_df = (
        values_df.dropna(subset="campo")
        .groupBy(*group_cols, file_col, arrived_at_col, "campo")
        .agg(
            F.count("valor").alias("valores"),
            F.min("posicion").alias("posicion"),
            *parseable_counts,
        )
    )
    matching_types = [
        F.when(F.expr(f"sum(as_{name}) = nullif(sum(valores), 0)"), name)
        for name in INFERRED_TYPES
    ]
    return file_stats_df.groupBy(*group_cols, "campo").agg(
        F.coalesce(*matching_types, F.lit("string")).alias("tipo"),
        F.sum("valores").alias("valores"),
        F.count("*").alias("archivos"),
        F.min(arrived_at_col).alias("primera_vez"),
        F.min("posicion").alias("posicion"),
    )


def find_rescued_values(
    values_df: DataFrame, fields_by_entity: dict[str, Sequence[Field]]
) -> DataFrame:
    """Return the raw values lost in record parsing, with their count (`veces`) per `entidad` and `file_path`.

    Values are checked against `fields_by_entity`. `motivo` is `bad_type` if a value does not match its column's
    type, or `unknown_field` if it maps to no column.
    """
    schema_rows = [
        (
            entity,
            (
                f"name {field.name}"
                if field.position is None
                else f"position {field.position}"
            ),
            *field[:2],
        )
        for entity, fields in fields_by_entity.items()
        for field in fields
    ]
    schema_df = create_literal_df(
        values_df.sparkSession,
        schema_rows,
        "entidad string, locator string, known string, tipo string",
    )
    positional_counts = {
        entity: sum(field.position is not None for field in fields)
        for entity, fields in fields_by_entity.items()
    }
    is_positional = (
        F.col("posicion")
        < F.create_map(*map(F.lit, sum(positional_counts.items(), ())))[
            F.col("entidad")
        ]
    )
    join_key = F.when(is_positional, F.expr("concat('position ', posicion)")).otherwise(
        F.expr("concat('name ', campo)")
    )
    reason = F.when(F.isnull("known"), "unknown_field")
    for data_type in INFERRED_TYPES:
        reason = reason.when(
            (F.col("tipo") == data_type) & ~_is_parseable_as(data_type), "bad_type"
        )
    return (
        values_df.withColumn("locator", join_key)
        # Small enough to broadcast: one row per table column.
        .join(F.broadcast(schema_df), ["entidad", "locator"], "left")
        .select(
            "entidad",
            "file_path",
            F.expr("coalesce(known, campo, '') AS campo"),
            "valor",
            reason.alias("motivo"),
        )
        .dropna(subset=["valor", "motivo"])
        .groupBy("entidad", "file_path", "campo", "valor", "motivo")
        .agg(F.count("*").alias("veces"))
    )
