"""Small data sets that are made up for the tests. Names, addresses and the broken files are all invented."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import ENTITIES, LINEAGE_COLUMNS, Entity
from tillhouse.sources.extract import UPLOADS_SCHEMA
from tillhouse.sources.scratch import create_literal_df

ARROW_TYPES = {
    "bigint": "int64",
    "double": "float64",
    "string": "string",
    "timestamp": pa.timestamp("us", "UTC"),
}
UPLOAD_COLUMNS = dict(column.split() for column in UPLOADS_SCHEMA.split(", "))
START = datetime(2024, 1, 1, tzinfo=UTC)

ID_CARDINALITIES = {
    "customer_id": 40,
    "product_id": 25,
    "order_id": 400,
    "order_item_id": 3000,
}
ROW_COUNTS = {
    "clientes": 160,
    "productos": 120,
    "pedidos": 1500,
    "detalle_pedidos": 3000,
}
VALID_DATES = [
    f"{START + timedelta(days):%Y-%m-%d}"
    for days in (*range(-60, 360, 7), 320, 334, 335)
]
BAD_DATES = [
    "",
    "2024-02-30",
    "2024-1-5",
    "05/01/2024",
    "2024-01-05 10:00",
    " 2024-01-05",
    "2024-01-05\n",
    "1970-01-01",
]
BAD_NUMBERS = [
    0.0,
    -0.0,
    -3.5,
    0.004,
    1.005,
    2.675,
    9e15,
    1e16,
    1e300,
    float("nan"),
    float("inf"),
]
BAD_COUNTS = [0, -2, 2**31 - 1, 2**31, -(2**40)]
BAD_TEXTS = [
    "",
    "  ",
    "\tlima",
    "\u00a0Lima",
    "o'neil-smith",
    "dos  espacios",
    'con, "coma"',
    "ñ" * 3000,
    "🛒 carro",
]

# Maps each field to (typical values, edge-case values).
FIELD_VALUES = {
    "nombre": (["ana", " LUIS ", "maría josé"], BAD_TEXTS),
    "apellido": (["de la cruz", "ÁVILA"], BAD_TEXTS),
    "email": (
        [f" User{i}@Example.com" for i in range(150)],
        ["", "a@b", "a@bcom", "a@example.com\n"],
    ),
    "ciudad": (["lima", "LIMA ", "Córdoba", "cordoba"], BAD_TEXTS),
    "pais": (["Perú", "peru\u0301", "chile"], ["", " ", "Chile\t"]),
    "fecha_registro": (VALID_DATES, BAD_DATES),
    "segmento": (["Retail", "Premium", " Premium "], ["retail", "VIP", ""]),
    "nombre_producto": (["Silla", " Mesa, roble "], BAD_TEXTS),
    "categoria": (["hogar", "HOGAR ", "tecnología", "Tecnologia"], ["", "hogar\u00a0"]),
    "subcategoria": (["oficina", "cocina", "otros"], [""]),
    "precio_unitario": ([10.0, 11.0, 9.0, 12.5, 19.99], BAD_NUMBERS),
    "proveedor": (["Norte", "norte", " Sur"], [""]),
    "stock_actual": ([5, 40, 100, 100_000], BAD_COUNTS),
    "fecha_pedido": (VALID_DATES, BAD_DATES),
    "canal_venta": (
        ["portal", " PORTAL", "aplicación"],
        ["", "portal\t", "aplicacion"],
    ),
    "estado_pedido": (
        ["completado", "COMPLETADO ", "en_proceso", "cancelado"],
        ["", "devuelto"],
    ),
    "total_pedido": ([10.0, 20.0, 35.5], BAD_NUMBERS),
    "cantidad": ([1, 1, 2, 3], BAD_COUNTS),
    "descuento": (
        [0.0, 0.0, 0.1, 0.125],
        [1.0, 1.00004, 1.00005, -0.00004, -0.1, 0.12345, 1e5, float("nan")],
    ),
}


def timestamp_at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def create_bronze_df(
    spark: SparkSession, entity: Entity, *source_rows: tuple
) -> DataFrame:
    """Create a Bronze DataFrame from (arrival hour, *entity fields) tuples."""
    rows = [
        (*fields, timestamp_at(hour + 1), f"file-{hour}", timestamp_at(hour))
        for hour, *fields in source_rows
    ]
    return create_literal_df(spark, rows, entity.raw_schema)


def write_landing_file(
    landing_dir: str, entity: Entity, file_name: str, text: str
) -> Path:
    """Write a file to the entity's landing directory and return its path."""
    file_path = Path(landing_dir, entity.name, file_name)
    file_path.parent.mkdir(parents=True, exist_ok=True)
    file_path.write_bytes(text.encode())
    return file_path


def write_table(
    data_dir: Path, name: str, columns: dict[str, str], rows: list[dict]
) -> None:
    """Write rows as a Parquet table with three part files."""
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    (data_dir / f"{name}.parquet").mkdir(parents=True)
    for part in range(3):
        pq.write_table(
            pa.Table.from_pylist(rows[part::3], schema),
            data_dir / f"{name}.parquet/part-{part}.parquet",
        )


def _generate_record(chance: random.Random, entity: Entity) -> dict:
    """Generate a record with skewed IDs (about a third are 1). About a sixth of non-ID values are edge cases or null."""

    def generate_value(field: str):
        if field in ID_CARDINALITIES:
            typical_values = [
                1,
                chance.randint(2, ID_CARDINALITIES[field]),
                chance.randint(2, ID_CARDINALITIES[field]),
            ]
            edge_cases = [0, -7, 2**62]
        else:
            typical_values, edge_cases = FIELD_VALUES[field]
        if field != entity.key and chance.random() < 0.05:
            return None
        return chance.choice(
            edge_cases
            if chance.random() < (0.02 if field in ID_CARDINALITIES else 0.12)
            else typical_values
        )

    return {field: generate_value(field) for field in entity.fields}


def _generate_raw_rows(chance: random.Random, entity: Entity) -> list[dict]:
    """Generate raw rows on a few arrival dates, to produce ties and gaps of exactly two, three and seven days."""
    rows = []
    for _ in range(ROW_COUNTS[entity.name]):
        arrived_at = START + timedelta(
            chance.choice([0, 40, 130, 250, *range(328, 342)])
        )
        lineage = (
            arrived_at + timedelta(hours=chance.choice([2, 26])),
            f"{arrived_at:%j}-{chance.choice('aBé')}",
            arrived_at,
        )
        rows.append(
            _generate_record(chance, entity) | dict(zip(LINEAGE_COLUMNS, lineage))
        )
    return chance.sample(rows + rows[::10], len(rows) + len(rows[::10]))


def _csv_text(chance: random.Random, records: list[dict]) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value).replace("\n", "")
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or chance.random() < 0.1
            else text
        )

    lines = [
        ",".join(map(format_field, record.values())).rstrip(chance.choice(["", ","]))
        for record in records
    ]
    lines.insert(chance.randrange(len(lines)), "")
    return chance.choice(["\n", "\r\n"]).join(
        [",".join(records[0]), *lines, *chance.choice([[], [""]])]
    )


def _json_text(chance: random.Random, records: list[dict]) -> str:
    def to_json_object(record: dict) -> dict:
        finite_items = [
            (key, value)
            for key, value in record.items()
            if str(value) not in ("nan", "inf")
        ]
        return dict(
            pair
            for pair in chance.sample(finite_items, len(finite_items))
            if pair[1] is not None or chance.random() < 0.5
        )

    dump_options = {
        "indent": chance.choice([None, 2]),
        "ensure_ascii": chance.random() < 0.5,
    }
    return json.dumps([to_json_object(record) for record in records], **dump_options)


def _file_text(chance: random.Random, entity: Entity, month: int) -> str:
    records = [
        _generate_record(chance, entity) for _ in range(ROW_COUNTS[entity.name] // 20)
    ]
    numeric_fields = [
        field for field, data_type in entity.fields.items() if data_type != "string"
    ]
    # Corrupt primary keys (so they parse as null) only from February onward, and never for customers.
    corruptible_fields = (
        numeric_fields
        if month > 1 and entity.name != "clientes"
        else numeric_fields[1:]
    )
    if corruptible_fields:
        chance.choice(records)[chance.choice(corruptible_fields)] = chance.choice(
            ["N/D", "12,50", "10%"]
        )
    if month > 2 and chance.random() < 0.6:
        records = [
            record | {"cupon": chance.choice([None, "", ' Año "10"'])}
            for record in records
        ]
    return (_csv_text if entity.file_format == "csv" else _json_text)(chance, records)


def _generate_uploads(chance: random.Random) -> list[dict]:
    def random_timestamp(month: int) -> datetime:
        return datetime(2025, month, chance.choice([1, 15]), tzinfo=UTC)

    uploads = [
        (
            entity.name,
            f"in/../batch {chance.randrange(14)}",
            random_timestamp(month),
            _file_text(chance, entity, month),
        )
        for entity in ENTITIES
        for month in (1, 2, 3, 4) * 4
    ]
    malformed_json = [
        "",
        " ",
        '[{"order_id": 7}, {"order',
        '{"order_id": 8}',
        '[{"order_id": 9}] x',
        "[1, 2]",
        "null",
    ]
    uploads += [
        ("pedidos", f"_bad{i}", random_timestamp(1), text)
        for i, text in enumerate(malformed_json)
    ]
    uploads += [
        (
            "pedidos",
            "_bad0",
            random_timestamp(4),
            '[{"order_id": 9001, "estado_pedido": "completado"}]',
        ),
        ("pedidos", "none", random_timestamp(2), " [ ] "),
        ("clientes", "none", random_timestamp(2), ""),
        ("productos", "header only", random_timestamp(2), "product_id,peso_kg\n"),
        ("devoluciones", "other", random_timestamp(2), "a,b\n1,2\n"),
        *(
            (entity, f"copy of {path}", random_timestamp(4), text)
            for entity, path, _, text in uploads[:64:8]
        ),
    ]
    return [
        dict(zip(UPLOAD_COLUMNS, (upload_id, *upload)))
        for upload_id, upload in enumerate(uploads)
    ]


def write_edge_case_data(data_dir: Path, seed: int = 7) -> None:
    """Write a dataset with skewed keys, duplicates, ties, nulls, numeric boundary values and malformed files."""
    chance = random.Random(seed)
    for entity in ENTITIES:
        write_table(
            data_dir,
            entity.raw_table,
            {**entity.fields, **LINEAGE_COLUMNS},
            _generate_raw_rows(chance, entity),
        )
    write_table(data_dir, "landing_uploads", UPLOAD_COLUMNS, _generate_uploads(chance))


def write_empty_data(data_dir: Path) -> None:
    for entity in ENTITIES:
        write_table(
            data_dir, entity.raw_table, {**entity.fields, **LINEAGE_COLUMNS}, []
        )
    write_table(data_dir, "landing_uploads", UPLOAD_COLUMNS, [])
