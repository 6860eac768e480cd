"""Small test tables made up mostly of edge-case values.

All data is synthetic, including the garbled text, tax IDs and fiscal access keys.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.operators.lines import ITEM_COLUMNS
from tillroll.sources.tables import ITEM_TYPE, SCHEMAS

DESCRIPTIONS = [
    None,
    "",
    " ",
    "\u00a0",
    "LEITE INTEGRAL 1L",
    "leite  integral 1l ",
    "CREME DE LEITE 200G",
    "PÃO DE QUEIJO 500 G",
    "PA\u0303O FRANCES",
    "PÃƒO DOCE",
    "PAO 0 G",
    'SUCO "DA CASA", 1,5 L',
    "SAL GROSSO 2 KG 1KG",
    "SALADA C/ SAL",
    "SALAME\\",
    "SAL\u0301",
    "DUAS\nLINHAS 350ML",
    "CR\r\nLF",
    "SO\rCR",
    "🛒 CAFÉ 70% 250G",
    "CAFE 700G",
    "BANANA D'ÁGUA",
    "#1 COUVE-FLOR",
    "null",
    '""',
    "LEIT. EM PO",
    "LEITO",
    "a_b",
    "\ufeffARROZ",
    "ARROZ " * 7000 + "BANANA",
]
CODES = [
    None,
    "",
    "007",
    "7",
    "7891000100103",
    "7891000100110",
    "7891000100127",
    "789100010010\n",
]
STORES = [
    None,
    "",
    " ",
    "MERCADO SOL",
    " mercado sol ",
    "ARMAZÉM D'OURO",
    "unknown",
    "Ｚ",
    "🛒",
]
UNITS = [None, "", "UN", " kg ", "KG", "un"]
AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.5,
    0.005,
    123456789.12,
    299.0,
]
PRICES = [1.0, 1.0, 2.99, 2.99, 2.99, 3.49, 4.005]
AMOUNT_STRINGS = [
    None,
    "",
    "--",
    "NaN",
    "Infinity",
    "1.234,56",
    "7.99",
    " 3,0 ",
    "R$ 4,19",
    "R$R$1",
    "1,234,5",
    "-0,5",
    "+2",
    "1e3",
    "0",
    ",5",
    "5,",
    "1,23456",
    "123456789012345",
    "2 UN",
]
PRICE_STRINGS = ["1", "2,99", "2,99", "3,49", "4,00", "5,00", "12,5"]
TIMESTAMPS = [
    None,
    datetime(1, 1, 1),
    datetime(2018, 11, 4, 0, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    *(
        datetime(2024, 1, 1, 10) + timedelta(days=n)
        for n in (0, 1, 29, 30, 31, 60, 95, 180)
    ),
]
DATE_STRINGS = [
    None,
    "",
    "  ",
    "31/02/2024 00:00:00",
    "05/03/2024 24:00:00",
    "5/3/2024 10:11:12",
    "05/03/2024",
    " 05/03/2024 10:11:12",
    "05/03/2024 10:11:12\n",
    "05/03/2024 10:11:12-03:00",
    "2024-03-05 10:11:12",
    "1/2/2024 3:04:05",
    "04/11/2018 00:30:00",
    "01/01/0001 00:00:00",
]
VALID_DATE_STRINGS = [
    "01/01/2024 10:00:00",
    "25/12/2024 06:00:00",
    "02/01/2025 00:00:00",
]
LANDING_TIMESTAMPS = [
    datetime(2025, 1, 1, 6),
    datetime(2025, 1, 1, 6, 0, 0, 1),
    datetime(2025, 1, 2),
    datetime(2025, 1, 1, 23, 59, 59, 500000),
    datetime(2025, 2, 1),
    datetime(2025, 4, 30, 18),
]
CNPJS = [
    None,
    "",
    "123",
    "11.222.333/0001-44",
    "11222333000144",
    "11222333000255",
    "9" * 14,
]
VALID_ACCESS_KEY = "43250111222333000144650010000000011000000017"
ACCESS_KEYS = [
    None,
    "",
    "  ",
    VALID_ACCESS_KEY,
    f"{VALID_ACCESS_KEY[:4]} {VALID_ACCESS_KEY[4:]}",
    VALID_ACCESS_KEY[:-1] + "0",
    VALID_ACCESS_KEY[:30],
    "delivery1",
    *(f"4324{month:02}{'7' * 38}" for month in range(14)),
]
KEYWORDS = [
    ("creme", "Non-food"),
    ("couve", "Vegetable"),
    ("couve-flor", "Vegetable"),
    ("salame", "Meat"),
    ("leite", "Dairy"),
    ("leit.", "Dairy"),
    ("QUEIJO", "Dairy"),
    ("café", "Beverage"),
    ("suco", "Beverage"),
    ("sal", "Seasoning"),
    ("pão", "Grain"),
    ("doce", "Sweet"),
    ("banana", "Fruit"),
    ("leite", "Fruit"),
]
FILTERS = [
    ("leite", "SOL"),
    ("leite", "SOL"),
    ("LEIT", ""),
    ("", "d'ouro"),
    ("caf_", "%"),
    ("70\\%", ""),
    ("duas%linhas", "_"),
    ("duas_linhas", "m"),
    ("a\\_b", ""),
    ("\\s\\al", ""),
    ("e\\\\", ""),
    (None, ""),
    ("sal", None),
    ("') OR 1=1 --", ""),
    ("leit.", ""),
    ("banana", "armazém"),
]
SEARCHES = [
    ("leite", "sol"),
    ("LEITE", "SOL"),
    ("", ""),
    ("70%", ""),
    ("a_b", " "),
    (None, ""),
    ("sal", None),
    ("banana", "é"),
    ("nowhere", ""),
    ("arroz " * 20, "🛒"),
]
MALFORMED_BODIES = [
    "",
    " \n\t",
    "[]",
    "{}",
    "[{}, {}]",
    "null",
    "12",
    '"text"',
    "<html></html>",
    "[{}, null]",
    "[{}, 5]",
    "[[{}]]",
    "{'store': 'A'}",
    '{"store": "A", "purchase": [{"Un":',
    '[{"purchase": [{"Un": "KG"}]}, {"store": "B", "purchase": [{"Un": "K',
    '{"store": "A" "cnpj": "1"}',
    '{"purchase": [null, {}]}\n{"purchase": [{}]}\n',
    "{} trailing",
    '[{"store": "A", "purchase": "none"}, {"purchase": [{"Descrição": "LEITE"}], "store": "SOL"}]',
    '{"purchase": {"Un": "KG"}, "store": {"name": "A", "tags": [1, 2]}}',
    '{"purchase": [7, {"Descri\\u00e7\\u00e3o": "SAL", "Qtde": 1.50, "Código": 2}, "x", []]}',
    '{"Store": "A", "a/b": true, "purchase": [{"Descricao": "LEITE", "Un": false}]}',
    '\ufeff{"purchase": [{"Un": "KG"}, "{\\"Un\\": \\"PC\\"}"]}',
    "{}]",
    "{}, {}",
    "\ufeff",
]

_ITEM_STRUCT = pa.struct([(field, pa.string()) for field in ITEM_COLUMNS])
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    f"array<{ITEM_TYPE}>": pa.list_(_ITEM_STRUCT),
}


def write_tables(data_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        fields = (column.split() for column in schema_ddl.split(", "))
        schema = pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields])
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def build_keyword_rows(keywords: Sequence[tuple[str, str]]) -> list[tuple]:
    """Build keyword rows prioritized by input order and return them in reverse order."""
    return [
        (
            10 * index - 20,
            keyword,
            food_type,
            "No" if food_type == "Non-food" else "Yes",
        )
        for index, (keyword, food_type) in reversed(list(enumerate(keywords)))
    ]


def _assign_random_ids(rows: Sequence[tuple], rng: random.Random) -> list[tuple]:
    """Prepend a unique random ID to each row, so IDs do not reflect row order."""
    row_ids = rng.sample(range(-(2**40), 2**40), len(rows))
    return [(row_id, *row) for row_id, row in zip(row_ids, rows)]
