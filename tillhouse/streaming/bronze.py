"""Bronze ingestion: append raw records from landing files, with lineage columns."""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.file_text import parse_as_type
from tillhouse.model import ARRIVED_AT, LINEAGE_COLUMNS, SOURCE_FILE, Entity, to_ddl
from tillhouse.operators.expectations import TableSpec
from tillhouse.session import run_concurrently, read_with_small_splits
from tillhouse.sources import catalog, filesystem
from tillhouse.sources.landing import (
    FILES_SCHEMA,
    LandingFolder,
    FileBatch,
    stored_text,
)
from tillhouse.sources.records import (
    Field,
    get_declared_fields,
    infer_field_types,
    find_rescued_values,
)
from tillhouse.sources.scratch import create_literal_df
from tillhouse.sources.tables import AppendTable
from tillhouse.streaming.runner import run_updates

RESCUED_SCHEMA = "entidad string, file_path string, campo string, valor string, motivo string, veces bigint"
RESCUE_REASONS = ("bad_type", "unknown_field")
PROFILE_COLUMNS = (
    "entidad",
    "campo",
    "tipo",
    "actualizacion",
    "valores",
    "distintos",
    "rescatados",
)


def build_bronze_spec(entity: Entity) -> TableSpec:
    return TableSpec(
        name=f"bronze_{entity.name}",
        table=entity.raw_table,
        key=entity.key,
        comment=f"Every record of the {entity.file_format.upper()} files landed for {entity.name}, uncleaned.",
        properties={"quality": "bronze", "source_format": entity.file_format},
    )


class BronzeTable:
    """A Bronze table with an entity's declared fields. Each file is ingested exactly once.

    `<table>_files` logs every processed file and whether it was readable (`legible`). With `keep_rescued`, values
    that do not fit the table schema are appended to `<table>_rescued`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entity: Entity,
        *,
        keep_rescued: bool = False,
    ):
        self.spark = spark
        self.entity = entity
        self.spec = build_bronze_spec(entity)
        self.rows = AppendTable(spark, f"{folder}/{entity.raw_table}")
        self.files = AppendTable(spark, f"{self.rows.path}_files")
        self.rescued = (
            AppendTable(spark, f"{self.rows.path}_rescued") if keep_rescued else None
        )

    def ingest(
        self, landing: LandingFolder, max_bytes_per_batch: int | None = None
    ) -> None:
        """Ingest the files that have landed since the last call."""

        def ingest_batch(batch_df: DataFrame, update_id: int) -> None:
            counters = [
                F.expr("count(*) AS files"),
                F.expr("count_if(NOT legible) AS illegible"),
            ]
            with stored_text(self.entity, batch_df) as text:
                files_df = landing.describe(
                    self.entity, text, self.rows.progress, update_id
                )
                file_count = self.files.write(
                    files_df, update_id, counters=counters
                ).notes(update_id)["files"]
                self._append(
                    FileBatch(
                        self.entity, text, self.files.read_update(update_id), file_count
                    ),
                    update_id,
                )

        if not self.rows.updates():
            self._create()
        with landing.tuned_for_reading():
            run_updates(
                landing.stream_text(self.entity, max_bytes_per_batch),
                self.rows.progress,
                ingest_batch,
            )

    def fields(self, update_id: int | None = None) -> list[Field]:
        """Return the table's fields as of the given update (the latest by default)."""
        return [Field(*field) for field in self.rows.notes(update_id)["fields"]]

    def read(self) -> DataFrame:
        return self.rows.read()

    def read_stream(self) -> DataFrame:
        """Stream new rows in the entity's declared schema, as expected by Silver.

        Silver sorts each task's entire input, so this also sets the session's split size; see `read_with_small_splits`.
        """
        size_bytes = filesystem.get_size_bytes(self.spark, self.rows.path)
        df = read_with_small_splits(
            self.spark,
            size_bytes,
            lambda session: AppendTable(session, self.rows.path).read_stream(),
        )
        return self.as_declared(df)

    def as_declared(self, df: DataFrame) -> DataFrame:
        """Cast `df` to the declared schema. Missing columns and values that cannot be cast become null."""
        stored_types = dict(df.dtypes)

        def cast_field(name: str, data_type: str) -> Column:
            value = F.col(name) if name in stored_types else F.lit(None)
            if stored_types.get(name) == "string":
                return parse_as_type(value, data_type)
            if (stored_types.get(name), data_type) == ("double", "bigint"):
                value = F.when(value == F.rint(value), value)
            return value.try_cast(data_type)

        return df.select(
            *(
                cast_field(*field).alias(field[0])
                for field in self.entity.fields.items()
            ),
            *LINEAGE_COLUMNS,
        )

    def describe_columns(self) -> DataFrame:
        """Profile each field: stored type, the update that added it, and non-null, distinct and rescued value counts."""
        update_ids = range(self.rows.last_update(), -1, -1)
        added_in = {
            field: update_id
            for update_id in update_ids
            for field in self.fields(update_id)
        }
        bronze_df = self.read()
        types = dict(bronze_df.dtypes)
        field_rows = [
            (self.entity.name, field.name, types[field.column], update_id)
            for field, update_id in added_in.items()
        ]
        fields_df = create_literal_df(
            self.spark,
            field_rows,
            "entidad string, campo string, tipo string, actualizacion int",
        )
        # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
        values = [
            (
                F.col(field.column) + 0
                if field.data_type == "double"
                else F.col(field.column)
            )
            for field in added_in
        ]
        names = F.lit([field.name for field in added_in]).cast("array<string>")
        name_value_pairs = F.arrays_zip(
            names,
            F.array(*(value.cast("string") for value in values)).cast("array<string>"),
        )
        values_by_field = bronze_df.select(
            F.inline(name_value_pairs).alias("campo", "valor")
        ).groupBy("campo")
        rescued_df = (
            self.rescued.read()
            if self.rescued
            else create_literal_df(self.spark, [], RESCUED_SCHEMA)
        )
        rescued_counts = (
            rescued_df.filter("motivo = 'bad_type'")
            .groupBy("campo")
            .agg(F.sum("veces").alias("rescatados"))
        )
        value_counts = values_by_field.agg(
            F.count("valor").alias("valores"),
            F.count_distinct("valor").alias("distintos"),
        )
        return (
            fields_df.join(value_counts, "campo", "left")
            .join(rescued_counts, "campo", "left")
            .fillna(0)
            .select(*PROFILE_COLUMNS)
        )

    def publish(self, namespaces: catalog.Namespaces) -> None:
        catalog.publish(
            self.spark, namespaces, self.spec, self.rows.location(), self.rows.schema()
        )

    def _first_fields(self) -> list[Field]:
        return get_declared_fields(self.entity)

    def _found_fields(
        self, batch: FileBatch, known_fields: Sequence[Field]
    ) -> Sequence[tuple[str, str]]:
        """Return the names and types of the batch's fields that need a column, in addition to `known_fields`."""
        return []

    def _create(self) -> None:
        self.files.create(FILES_SCHEMA)
        if self.rescued:
            self.rescued.create(RESCUED_SCHEMA)
        fields = self._first_fields()
        self.rows.create(
            to_ddl(
                {field.column: field.data_type for field in fields} | LINEAGE_COLUMNS
            ),
            notes={"fields": fields},
        )

    def _fields_for(self, batch: FileBatch, update_id: int) -> list[Field]:
        fields = {field.name: field for field in self.fields(update_id - 1)}
        used_names = {
            "update",
            *self.entity.fields,
            *(field.column.lower() for field in fields.values()),
        }
        for name, data_type in self._found_fields(batch, list(fields.values())):
            if name not in fields:
                fields[name] = Field(
                    name,
                    data_type,
                    (
                        name
                        if name in self.entity.fields
                        else _make_unique_column_name(name, used_names)
                    ),
                )
                used_names.add(fields[name].column.lower())
        return list(fields.values())

    def _append(self, batch: FileBatch, update_id: int) -> None:
        fields = self._fields_for(batch, update_id)
        writes = [
            (
                self.rows,
                batch.records(fields),
                {"fields": fields},
                ["count(*) AS records"],
            )
        ]
        if self.rescued:
            lineage_cols = {
                "entidad": F.lit(self.entity.name),
                "file_path": F.col(SOURCE_FILE),
            }
            values_df = batch.values(fields).withColumns(lineage_cols)
            counters = [
                f"zeroifnull(sum(if(motivo = '{reason}', veces, 0))) AS {reason}"
                for reason in RESCUE_REASONS
            ]
            writes.append(
                (
                    self.rescued,
                    find_rescued_values(values_df, {self.entity.name: fields}),
                    {},
                    counters,
                )
            )

        def write_table(entry: tuple[AppendTable, DataFrame, dict, list[str]]) -> None:
            table, df, metadata, counters = entry
            table.write(
                df, update_id, metadata, [F.expr(counter) for counter in counters]
            )

        run_concurrently(self.spark, write_table, writes)


class EvolvingBronzeTable(BronzeTable):
    """A Bronze table with schema evolution: every new source field is added as a string column, without limit.

    Existing rows are not rewritten; columns added later are read as null for those rows.
    """

    def added_columns(self) -> dict[str, str]:
        """Map the source name of each undeclared field to its column name."""
        return {
            field.name: field.column
            for field in self.fields()
            if field.name not in self.entity.fields
        }

    def _found_fields(
        self, batch: FileBatch, known_fields: Sequence[Field]
    ) -> Sequence[tuple[str, str]]:
        undeclared_df = batch.values(known_fields).filter(
            f"campo IS NOT NULL AND (posicion < {len(self.entity.fields)}) IS NOT TRUE"
        )
        return sorted(
            undeclared_df.select("campo", F.lit("string")).distinct().collect()
        )


class InferredBronzeTable(BronzeTable):
    """A Bronze table whose schema is inferred from the data.

    A column is added in the update where its field first appears, using the narrowest type that fits all its values
    in that update's files. The type never changes; later values that do not fit are stored as null and rescued.
    """

    def _first_fields(self) -> list[Field]:
        return []

    def _found_fields(
        self, batch: FileBatch, known_fields: Sequence[Field]
    ) -> Sequence[tuple[str, str]]:
        inferred_df = infer_field_types(
            batch.values(known_fields), [], SOURCE_FILE, ARRIVED_AT
        )
        sorted_fields = sorted(
            inferred_df.select(F.zeroifnull("posicion"), "campo", "tipo").collect()
        )
        return [(name, data_type) for _, name, data_type in sorted_fields]


def _make_unique_column_name(field: str, used_names: set[str]) -> str:
    """Return the field name if it is a simple, unused identifier (Spark ignores case), else sanitize it and add a hash."""
    if re.fullmatch("[A-Za-z][A-Za-z0-9_]*", field) and field.lower() not in used_names:
        return field
    return f"campo_{re.sub('[^A-Za-z0-9]+', '_', field)}_{hashlib.sha256(field.encode()).hexdigest()[:8]}"
