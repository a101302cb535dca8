"""Upload log reports: ingestion audits, schema inference and values dropped by Bronze.

The log has one row per upload: upload_id, entidad, file_path, modified_at and contenido (the file content).
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import file_text
from tillhouse.model import ENTITIES, Entity
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.sources.landing import FILE_KEY, UPLOAD_ORDER, earliest_uploads
from tillhouse.sources.records import (
    tokenize_csv_lines,
    extract_csv_values,
    get_declared_fields,
    infer_field_types,
    has_format,
    extract_json_values,
    find_rescued_values,
    parse_records,
)
from tillhouse.sources.scratch import materialize


def _summarize_uploads(uploads: DataFrame) -> DataFrame:
    """Replace each upload's content with a `digest` and `records` count (null if unreadable) to avoid shuffling it."""
    content = F.col("contenido")
    record_count = F.when(
        has_format("csv"), F.size(file_text.split_csv_lines(content)) - 1
    ).when(
        has_format("json") & file_text.is_json_records(content),
        F.json_array_length(content),
    )
    summary_columns = [
        record_count.cast("bigint").alias("records"),
        F.sha2(content, 256).alias("digest"),
    ]
    return materialize(
        uploads.select("upload_id", *FILE_KEY, "modified_at", *summary_columns)
    )


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Label each upload as `ingested` or with the reason it was skipped: `overwrite`, `unreadable` or `empty`.

    `registros` is the upload's Bronze row count. `cambiado` flags overwrites that differ from the
    ingested upload; these corrections reach the warehouse only through a full refresh.
    """
    summaries = _summarize_uploads(uploads)
    ingested = first_per_key(summaries, FILE_KEY, UPLOAD_ORDER)
    first_uploads = ingested.selectExpr(
        *FILE_KEY, "upload_id AS first_id", "digest AS first_digest"
    )
    outcome = (
        F.when(F.expr("upload_id <> first_id"), "overwrite")
        .when(F.isnull("records"), "unreadable")
        .when(F.expr("records < 1"), "empty")
        .otherwise("ingested")
    )
    return (
        join_lookup(summaries, first_uploads, FILE_KEY)
        .withColumn("resultado", outcome)
        .selectExpr(
            "upload_id",
            *FILE_KEY,
            "resultado",
            "if(resultado = 'ingested', records, 0L) AS registros",
            "if(resultado = 'overwrite', digest <> first_digest, NULL) AS cambiado",
        )
    )


def find_duplicate_files(uploads: DataFrame) -> DataFrame:
    """Find ingested files whose content duplicates an earlier file (`original`), with their Bronze row counts."""
    content_key = ["entidad", "digest"]
    files = first_per_key(_summarize_uploads(uploads), FILE_KEY, UPLOAD_ORDER).filter(
        "records > 0"
    )
    originals = first_per_key(files, content_key, UPLOAD_ORDER).selectExpr(
        *content_key, "file_path AS original"
    )
    duplicates = join_lookup(files, originals, content_key).filter(
        "file_path <> original"
    )
    return duplicates.selectExpr(*FILE_KEY, "original", "records AS registros")


def find_pending_corrections(uploads: DataFrame) -> DataFrame:
    """Find the changes a full refresh would apply: the ids `added`, `withdrawn` or `changed` in each file.

    Compares each file's latest upload with its first, parsing records as Bronze would store them.
    Record order, duplicates and records without an id are ignored.
    """
    upload = F.struct(*UPLOAD_ORDER, "digest")
    changed_uploads = (
        _summarize_uploads(uploads)
        .groupBy(*FILE_KEY)
        .agg(F.min(upload).alias("first"), F.max(upload).alias("last"))
        .filter("first.digest <> last.digest")
        .selectExpr(
            "stack(2, first.upload_id, false, last.upload_id, true) AS (upload_id, is_last)"
        )
    )
    versions = materialize(uploads.join(changed_uploads, "upload_id"))

    def flag_record_presence(entity: Entity) -> DataFrame:
        records = parse_records(
            versions.filter(F.col("entidad") == entity.name),
            entity,
            [*FILE_KEY, "is_last"],
        )
        presence_flags = [
            F.expr("any(NOT is_last) AS was_there"),
            F.expr("any(is_last) AS is_there"),
        ]
        deduplicated = (
            records.dropna(subset=entity.key)
            .groupBy(*FILE_KEY, *entity.fields)
            .agg(*presence_flags)
        )
        return deduplicated.selectExpr(
            *FILE_KEY, f"{entity.key} AS clave", "was_there", "is_there"
        )

    change_type = (
        F.when(~F.bool_or("was_there"), "added")
        .when(~F.bool_or("is_there"), "withdrawn")
        .when(F.expr("any(was_there <> is_there)"), "changed")
    )
    changes = (
        union_all(map(flag_record_presence, ENTITIES))
        .groupBy(*FILE_KEY, "clave")
        .agg(change_type.alias("cambio"))
    )
    return changes.dropna(subset="cambio")


def _extract_ingested_values(uploads: DataFrame) -> DataFrame:
    """Extract every field value from the records that Bronze ingests."""
    files = earliest_uploads(uploads)
    metadata_columns = [*FILE_KEY, "modified_at"]
    csv_values = extract_csv_values(
        tokenize_csv_lines(files.filter(has_format("csv")), metadata_columns),
        metadata_columns,
    )
    return csv_values.union(
        extract_json_values(files.filter(has_format("json")), metadata_columns)
    )


def infer_fields(uploads: DataFrame) -> DataFrame:
    """Infer each entity's fields, choosing the narrowest type that fits their values across all files.

    Also returns the value count, the number of files containing the field, the arrival time of the
    first such file and, for CSV, the field's position.
    """
    return infer_field_types(
        _extract_ingested_values(uploads), ["entidad"], "file_path", "modified_at"
    )


def with_inferred_fields(entity: Entity, fields: DataFrame) -> Entity:
    """Return a copy of `entity` with the fields from `infer_fields`, to ingest its files without a declared schema."""
    entity_fields = fields.filter(F.col("entidad") == entity.name)
    ordered = entity_fields.orderBy(
        "posicion", F.col("campo") != entity.key, "primera_vez", "campo"
    )
    return replace(entity, fields=dict(ordered.select("campo", "tipo").collect()))


def extract_rescued_values(uploads: DataFrame) -> DataFrame:
    """Return the raw values that Bronze drops, with their occurrence counts per file.

    `motivo` is `bad_type` for text in a numeric column and `unknown_field` for an undeclared field.
    """
    return find_rescued_values(
        _extract_ingested_values(uploads),
        {entity.name: get_declared_fields(entity) for entity in ENTITIES},
    )
