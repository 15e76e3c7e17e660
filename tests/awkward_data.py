"""Small edge-case tables with many nulls, ties, duplicates and malformed values.

All names, amounts and corrupted files are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarjetero.schemas import SCHEMAS
from tests.workbook_builder import build_workbook

BAD_DATES = [
    None,
    "",
    "0",
    "7/3/2024",
    "2023/01/05",
    "2023-1-5",
    "2023-02-30",
    "0000-01-01",
    " 2023-01-31",
    "2023-01-31\n",
    "2023-01-31 24:00:00",
    "2023-01-31T10:00:00",
]
CUTOFFS = [
    "2022-11-30",
    "2022-12-31",
    "2023-01-31",
    "2023-01-31 23:59:59",
    "2023-02-15",
    "2023-02-28",
    "2023-03-31",
    "2023-05-31",
    "2023-12-31",
    "2024-06-30",
    "2024-07-31",
]
DAYS = [
    "1500-03-01",
    "2022-12-04",
    "2022-12-05",
    "2022-12-06 08:00:00",
    "2023-01-30",
    "2023-02-01",
    "2023-03-05",
    "2024-12-25 23:00:00",
    "2024-12-26",
    "9999-12-31",
]
AMOUNTS = [
    None,
    *map(
        Decimal, ["-5", "0", "299999.99999", "300000", "1000000", "3000000", "5000000"]
    ),
    Decimal("999999999999999.99999"),
]
NAMES = [
    None,
    "",
    " ",
    "Ana Paz",
    "ana  paz ",
    "Eva|Sol",
    'Luz "la" Mar;,\\',
    "dos\r\nlíneas\n",
    "Zoe 😀",
    "Zoe \uffee",
    "#x\ry",
    *(f"Persona {i}" for i in range(40)),
]
STATUSES = [
    None,
    "",
    "activa",
    "AÇTIVA",
    "ac\u0327tiva",
    "inativa",
    "inativa ",
    *["Activa"] * 30,
]

CSV_FILES = [
    (
        "plain.csv",
        "Identificación,Año,% Interés\n007,2023,1.000005\n+8,NA,2e-1\n".encode(),
    ),
    (
        "bom.CSV",
        '\ufeff\r\n" AÑO ",Observación\r\n\r\n2024,"a|b\r\n""c"", d\\"\r\n2025'.encode(),
    ),
    (
        "again.csv",
        "Identificación,Año,% Interés\n007,2023,1.000005\n+8,NA,2e-1\n".encode(),
    ),
    ("odd headers.csv", b"a.b,`c`,,it's,Millas\n1,2,3,4, 5 \n"),
    ("header only.csv", b"Cuotas,Nuevo"),
    ("backup.csv.bak", b"a,b\n1,2\n"),
    ("latin.csv", "Año\n1\n".encode("latin-1")),
    ("nothing.csv", b""),
    ("cut.csv", b'a,b\n1,"2'),
    ("twins.csv", "Código,codigo\n1,2\n".encode()),
    ("long.csv", b"a,b\n1,2,\n"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table by sampling from small pools of edge-case values."""
    rng = random.Random(seed)
    customer_ids = [None, -3, 2**40, *range(1, 30), *[1] * 12]
    category_codes = [None, *range(1, 9)]

    def generate_rows(count: int, *value_pools: list) -> list[tuple]:
        rows = [tuple(map(rng.choice, value_pools)) for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    mixed_dates = BAD_DATES + CUTOFFS * 2 + DAYS * 2
    text_columns = [
        ["1", " +2 ", "-007", None],
        ["01234567890123456", "1234567890123456789", None],
        ["9223372036854775807", "-9223372036854775808"],
        ["9223372036854775808", "1"],
        ["1", "30d", "NaN", ""],
        mixed_dates,
        ["5.", ".5", "1E3", "-0.000005", "0.0000049", "1.500000"],
        ["999999999999999.999994", "00.1"],
        ["999999999999999.999995", "1"],
        ["1\t", "1"],
        ["١٢", "1"],
        NAMES,
        [None],
    ]
    doubles = [
        None,
        float("nan"),
        float("inf"),
        -1e15,
        0.1,
        1.000005,
        -2.5e-5,
        123456789012.34567,
    ]
    small_ints = [None, -1, 2]
    booleans = [None, True, False]
    timestamps = [
        None,
        datetime(2024, 3, 10, 2, 30),
        datetime(2023, 12, 31, 23, 59, 59),
    ]
    branch_workbook = build_workbook(
        {
            "Transacciones": [["Identificación", "Id Transacción"], [1, 5], ["x", 6]],
            "Clientes": [["Nombre", "Identificación"], ["Ana|Paz", 1]],
        }
    )
    xlsx_files = [
        ("a.xlsx", branch_workbook),
        ("cut.xlsx", branch_workbook[:200]),
        ("a.xlsx.tmp", branch_workbook),
    ]
    return {
        "clientes": generate_rows(
            70,
            NAMES,
            customer_ids[:28] + [50, 51, 1, 1, None],
            [None, "CC", "cc", "CC ", "NIT"],
            [None, "Joven", "jove", "jovén", "ojven", *["joven"] * 25],
            [None, "credito", "debito"],
            mixed_dates,
            STATUSES,
        ),
        "transacciones": generate_rows(
            700,
            customer_ids,
            [None] * 60 + list(range(500)),
            mixed_dates,
            category_codes + [99],
            [None, "", "a|b", "a b", "aprovada", *["aprobada"] * 10],
            AMOUNTS,
        ),
        "categorias_consumo": generate_rows(
            18,
            category_codes,
            [None, "", "Cine", "cine", "Óptica", "Ropa", "Zapatos 😀"],
            [None, "Cali", "Pasto"],
            [None, "Valle", "Nariño"],
        ),
        "rachas": generate_rows(330, customer_ids, BAD_DATES + CUTOFFS * 6, AMOUNTS)
        + [(None, "2023-08-31", None)],
        "retiros": generate_rows(36, customer_ids + [77], mixed_dates),
        "extractos": generate_rows(40, *text_columns),
        "cupos": generate_rows(
            60,
            customer_ids,
            small_ints,
            small_ints,
            doubles,
            doubles,
            booleans,
            NAMES,
            ["007"],
            timestamps,
        ),
        "archivos_csv": [(file_id, *file) for file_id, file in enumerate(CSV_FILES)],
        "libros_xlsx": [(file_id, *file) for file_id, file in enumerate(xlsx_files)],
    }


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the schema of the given issuer table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
