"""Small source tables with many edge cases. All values are synthetic test data."""

import datetime as dt
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dryspell.schema import (
    COMPANION_SCHEMA,
    FEED_SCHEMA,
    LEVELS,
    LINES_SCHEMA,
    RAW_SCHEMA,
)
from dryspell.sources import tables

SCHEMAS = {
    tables.READINGS: to_arrow_schema(RAW_SCHEMA),
    **dict.fromkeys(tables.COMPANIONS.values(), to_arrow_schema(COMPANION_SCHEMA)),
    tables.FEED: to_arrow_schema(FEED_SCHEMA),
    tables.LINES: to_arrow_schema(LINES_SCHEMA),
    tables.VECTORS: pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

HEADER = ",".join(RAW_SCHEMA.names)

DATES = [19691230, 20111220, 20111227, 20120103, 20120104, 20120229, 20211228, 20220104]
INVALID_DATES = [None, 0, -2012010, 2012011, 20110229, 20121301, 20120100, 99999999]
STATES = [
    "AA",
    "BB",
    "CC",
    "DD",
    "aa",
    "AA ",
    "ＡA",
    "😀",
    'E, "é" \\',
    "two\nlines",
    "",
    None,
]
INVALID_LEVELS = [None, "", "none", "D9", " D0"]
SHARES = [None, 0.0, 0.0, -0.0, 0.1, 12.5, 37.25, 80.0, 100.0, 100.01, -1.0]

# Synthetic CSV lines that are deliberately malformed.
EDGE_CASE_LINES = [
    "",
    " ",
    HEADER,
    '"map_date",only',
    ",,,,,,,,,",
    '"","","","","","","","","",""',
    '20120103," a,""b"" ",2012-01-03,,1,None,1e1,+.5,101.8,-7.',
    '+20120230,A"A,,,-0,D1,"12.5",0,0,"3',
    "2147483648,AA,,,1,D1,1,1,1,1",
    "20120103,AA,2012-02-30,open,1,D1,1,1,1,1",
    "20120103,AA,,2012-1-3,1,D1,1,1,1,1",
    "20120103,AA,,,1.0,D1,1,1,1,1",
    "20120103,AA,,,1,D1, 1,1,1,1",
    '20120103,AA,,,1,D1,1,"12,480.5",1,1',
    "20120103,AA,,,1,D1,1,1,NaN,NA",
    "20120103,AA,,,1,D1,1,1,1,1d",
    "20120103,AA,,,1,D1,1,1,1,１",
    "20120103,AA,,,1,D1,1,1,1",
    "20120103,AA,,,1,D1,1,1,1,1,",
    '20120103,"AA,,,1,D1,1,1,1,1',
    '"' + 'stopped, ""here"" ' * 5_000,
]


def build_tables(seed=7):
    """Generate the rows of every source table, keyed by table name."""
    rng = random.Random(seed)

    def random_key():
        return rng.choice(DATES * 4 + INVALID_DATES), rng.choice(STATES)

    def random_reading():
        level = rng.choice([*LEVELS * 4, *INVALID_LEVELS])
        valid_end = rng.choice([None, dt.date(2012, 1, 9)])
        area_pct = rng.choice(SHARES)
        pop_pct = rng.choice([None, 0.0, 100.0, 101.8])
        return (
            *random_key(),
            None,
            valid_end,
            1,
            level,
            area_pct,
            rng.choice([None, 5.0]),
            pop_pct,
            area_pct,
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 4)

    def random_received_at():
        hours = rng.choice([0, 23, 24, 24 * 7, 24 * 8])
        return dt.datetime(2022, 1, 4, 0, 30, tzinfo=dt.UTC) + dt.timedelta(hours=hours)

    def random_csv_line():
        date = rng.choice(DATES)
        level = rng.choice(LEVELS)
        area_pct = rng.choice([0, 2.5, ""])
        return f"{date},{rng.choice(STATES[:2])},2012-01-03,,1,{level},{area_pct},3000000000,1,2"

    def random_vector():
        return [rng.choice([0.0, 0.5, 3.0]) for _ in range(63)] + [1.0]

    readings = add_duplicates([random_reading() for _ in range(900)])
    readings += [
        (20111220, "ONLY_D0", None, None, 1, "D0", 5.0, 1.0, 1.0, 1.0),
        (20111220, "NEVER", None, None, 1, "None", 100.0, 1.0, 1.0, 1.0),
        (20111220, "BLANK", None, None, 1, "D1", None, 1.0, 1.0, 1.0),
        (20120103, "BLANK", None, None, 1, "D1", None, 1.0, 1.0, 1.0),
        *(
            (20120103, "NO_D0", None, None, 1, level, 5.0, 1.0, 1.0, 1.0)
            for level in LEVELS[2:]
        ),
        *(
            (20120103, "OVER", None, None, 1, level, 20.0, 1.0, 16.7, 1.0)
            for level in LEVELS
        ),
    ]
    feed_rows = [random_reading() for _ in range(300)] + rng.choices(readings, k=60)
    csv_files = {
        "clean.csv": [HEADER, *(random_csv_line() for _ in range(40)), HEADER],
        "broken.csv": [
            "",
            HEADER,
            *EDGE_CASE_LINES,
            *EDGE_CASE_LINES,
            random_csv_line(),
        ],
        "header_only.csv": [HEADER, ""],
        "other.csv": ['"a,b",,c', "1,2012-01-03,", "-2,2012-01-04,", "too,few"],
    }
    vectors = add_duplicates([random_vector() for _ in range(40)])
    vectors += [
        None,
        [],
        [1.0] * 65,
        *([invalid] + [1.0] * 63 for invalid in (None, math.nan, math.inf)),
    ]
    return {
        tables.READINGS: readings,
        **{
            table_name: add_duplicates(
                [(*random_key(), *rng.choices(SHARES, k=6)) for _ in range(120)]
            )
            for table_name in tables.COMPANIONS.values()
        },
        tables.FEED: add_duplicates(
            [(i, random_received_at(), *row) for i, row in enumerate(feed_rows)]
        ),
        tables.LINES: [
            (file_name, line_number, line)
            for file_name, lines in csv_files.items()
            for line_number, line in enumerate(lines, 1)
        ],
        tables.VECTORS: [
            (vec_id, embedding, rng.choice([None, 0, 1, 2]) if vec_id else 9)
            for vec_id, embedding in enumerate(vectors)
        ],
    }


def write_table(path, table_name, rows):
    """Write the rows to a single Parquet file using the given table's schema."""
    schema = SCHEMAS[table_name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write(data_dir, rows_by_table):
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            tables.table_path(str(data_dir), table_name),
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)
