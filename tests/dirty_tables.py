"""Generate small marketplace tables with data quality issues in nearly every row.

All IDs, names and corrupted values are synthetic test data.
"""

from random import Random

from tallyhouse.marketplace.schema import COLUMNS, DELIVERY_SOURCES
from tests.support import get_load_time

MISSING_VALUES = [None, None, "", " ", "\u00a0\u3000", "\t"]
VALID_VALUES = {
    "INTEGER": ["1", "2", "3", "5", "01", "1.0", "2.5", "-1", " 4\n", "1e0", "-0.4"],
    "DECIMAL(18,2)": [
        "10.00",
        "10.01",
        "0",
        "20",
        "-0.004",
        "-0.005",
        "1.005",
        "1e1",
        ".5",
        "5.",
    ],
    "DOUBLE": ["-23.5", "-23.25", "0", "45", "91", "-180", "1.5e1", " 12.125 ", "300"],
    "BOOLEAN": ["True", "false", "Y", "no", "1", "\tT "],
    "DATE": ["2024-01-02", "2024/1/5", "2024-01-02 23:59", "2023-12-31"],
    "TIMESTAMP": [
        "2024-01-02 03:04:05",
        "2024-01-02T03:04:05+02:00",
        "2024/1/2 3:4",
        "2024-01-02",
        "2024-03-10 02:30:00",
        "2024-02-29 23:59:59.1234567Z",
        "2023-12-31 00:00:00",
    ],
}
INVALID_VALUES = [
    "x",
    "1,50",
    "$ 3",
    "nan",
    "1e400",
    "3000000000",
    "\u00a07",
    "2024-02",
    "2023-02-29",
    "0x1F",
]
TEXT_VALUES_BY_SUFFIX = {
    "_id": [*"abcdefgh", "A", " a", "ä", "\U0001f600", "\uff5e"],
    "_prefix": ["01000", "1000", "02000", "03000", "01000 "],
    "_city": ["são luís", "sa\u0303o lui\u0301s", "SAO LUIS ", "ilhéus", "natal"],
    "_state": ["MA", "ma", " MA", "BA"],
    "_status": ["created", "shipped", "delivered", "Delivered", "lost"],
    "_type": ["boleto", "voucher", "wallet"],
    "": ["ótimo", "Ótimo ", 'a "b", c\\', "two\r\nlines", "x|y\n", "NULL", "007"],
}
LOAD_DAY_OFFSETS = [0, 0, 1, 2, 29, 30, 31, 45, 181, 181.875, 182, 250]


def generate_dirty_rows(
    seed: int, size: int = 90
) -> dict[str, list[dict[str, object]]]:
    """Generate rows for every raw table and the landed files table."""
    rng = Random(seed)
    tables = {}
    for source in COLUMNS:
        # Keep parent tables small so that many child rows are orphans.
        row_count = size if source in (*DELIVERY_SOURCES, "geolocation") else size // 5
        rows = [_generate_record(rng, source) for _ in range(row_count)]
        rows += [*rng.sample(rows, row_count // 4), dict.fromkeys(COLUMNS[source])]
        day_offsets = rng.choices(LOAD_DAY_OFFSETS, k=len(rows))
        tables[source] = [
            row
            | {
                "_source_file": f"{source}/{int(offset)}.csv",
                "_loaded_at": get_load_time(offset),
            }
            for row, offset in zip(rows, day_offsets, strict=True)
        ]
    tables["landed_files"] = _generate_landed_files(rng)
    return tables


def _generate_record(rng: Random, source: str) -> dict[str, str | None]:
    record = {}
    for column, target_type in COLUMNS[source].items():
        text_values = next(
            values
            for suffix, values in TEXT_VALUES_BY_SUFFIX.items()
            if column.endswith(suffix)
        )
        value_pools = [
            MISSING_VALUES,
            INVALID_VALUES,
            VALID_VALUES[target_type.name] if target_type else text_values,
        ]
        record[column] = rng.choice(rng.choices(value_pools, weights=[8, 4, 88])[0])
    return record


def _generate_landed_files(rng: Random) -> list[dict[str, object]]:
    files = [
        {
            "file_path": f"drop-{drop_id}/{source}{rng.choice(['.csv', '.csv', '.CSV'])}",
            "drop_id": drop_id,
            "source_name": source,
            "delivered_at": get_load_time(rng.randrange(3)),
            "file_text": _generate_file_text(rng, source or "orders"),
        }
        for drop_id in range(25)
        for source in (*DELIVERY_SOURCES, "sellers", None)
        if rng.random() < 0.93
    ]
    redelivered_files = [
        file | {"file_path": f"again/{file['file_path']}"} for file in files[::5]
    ]
    return files + redelivered_files


def _generate_file_text(rng: Random, source: str) -> str:
    columns = list(COLUMNS[source])
    header = rng.choice(
        [columns, columns, columns[::-1], columns[1:], [*columns, "note"]]
    )
    rows = [_generate_record(rng, source) for _ in range(rng.randrange(4))]

    def format_field(value: str | None) -> str:
        omit_quotes = rng.random() < 0.7 and not set(value or "") & set('",\r\n')
        return (
            value or "" if omit_quotes else '"' + (value or "").replace('"', '""') + '"'
        )

    records = [header, *([row.get(name, "extra") for name in header] for row in rows)]
    text = rng.choice(["\n", "\r\n", "\n\r\n"]).join(
        ",".join(map(format_field, r)) for r in records
    )
    well_formed = [text, f"{text}\n", f"\ufeff{text}\r\n", f"\n{text}"]
    malformed = [
        "",
        "\ufeff\n",
        f"{text}\nshort",
        f"{text},\n",
        f'{text}\n"open',
        f'x"y{text}',
    ]
    return rng.choice(well_formed if rng.random() < 0.85 else malformed)
