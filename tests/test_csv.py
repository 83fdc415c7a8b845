"""Tests for CSV parsing, validation and file ingestion. All malformed input is synthetic."""

import csv
import datetime as dt
import gzip
import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from dryspell.functions.csv_fields import split_fields, cast_field
from dryspell.operators import csv_lines, csv_records
from dryspell.plans import ingest, ingest_sql, loading, quality
from dryspell.schema import COMPANION_SCHEMA, LINES_SCHEMA, RAW_SCHEMA
from dryspell.sources import csv_files, tables
from dryspell.sources.outputs import OutputFolder
from tests.awkward_tables import HEADER
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    raw_row,
    make_raw_table,
    collect_rows,
)


def make_lines_table(spark, lines):
    rows = [("export.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_split_fields_matches_stdlib_csv_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    fields = split_fields(col("line_text"))
    actual = dict(
        collect_rows(make_lines_table(spark, lines).select("line_text", fields))
    )
    assert actual == {line: next(csv.reader([line])) for line in lines}


@pytest.mark.parametrize(
    ("data_type", "fitting", "misfits"),
    [
        (
            "int",
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "1 ", "７", "-"],
        ),
        (
            "double",
            {"1e2": 100, "-.5": -0.5, "3.": 3},
            ["NaN", "inf", "1d", "0x1p2", ".", "1\n"],
        ),
        (
            "date",
            {"2012-02-29": dt.date(2012, 2, 29)},
            ["2011-02-29", "2012-2-9", "0000-01-01"],
        ),
        ("string", {" None": " None"}, [""]),
    ],
)
def test_cast_field_is_strict_and_does_not_trim(spark, data_type, fitting, misfits):
    cast_df = make_lines_table(spark, [*fitting, *misfits]).select(
        "line_text", cast_field(col("line_text"), data_type)
    )
    assert dict(collect_rows(cast_df)) == fitting | dict.fromkeys(misfits)


def test_lines_are_validated_independently(spark):
    lines = [
        HEADER,
        '1,"AA,,,1,D0,1,1,1,1',
        "",
        "0,AA,,,1,None,1,,,",
        "1,AA,,open,1,D0,NA,1,1,1",
    ]
    validated_df = csv_lines.validate_lines(make_lines_table(spark, lines))
    assert collect_rows(csv_lines.get_accepted_rows(validated_df)) == [
        ("export.csv", 0, "AA", None, None, 1, "None", 1.0, None, None, None)
    ]
    assert collect_rows(csv_lines.get_rejected_lines(validated_df)) == [
        ("export.csv", 2, lines[1], "field_count", None),
        ("export.csv", 5, lines[4], "bad_value", "valid_end"),
    ]


def test_schema_inference_widens_types(spark):
    header = 'a,"b",c,d,e,f,g'
    lines = [
        "",
        header,
        "1,1,1,2012-01-03,1,1,",
        header,
        '"2",3000000000,.5,,2012-01-03,NA,',
        "x",
    ]
    assert sorted(
        collect_rows(
            csv_lines.infer_schemas(make_lines_table(spark, lines)).drop("file_name")
        )
    ) == [
        (1, "a", "int", 2),
        (2, "b", "bigint", 2),
        (3, "c", "double", 2),
        (4, "d", "date", 1),
        (5, "e", "string", 2),
        (6, "f", "string", 2),
        (7, "g", "string", 0),
    ]


def test_ingest_writes_quarantined_lines_and_counts(spark, awkward_dir, tmp_path):
    accepted_df = ingest.ingest_csv_readings(spark, awkward_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(
        str(tmp_path / "loaded_exports" / "status=quarantined")
    )
    rejected_df = quarantine_df.select(*LINES_SCHEMA.names, "reason", "bad_column")
    assert_matches_sql(rejected_df, ingest_sql.CSV_REJECTED_LINES, awkward_dir)
    ingest.csv_to_severity_index(spark, awkward_dir, str(tmp_path / "index"))
    counts_df = spark.read.parquet(str(tmp_path / "index" / "line_counts"))
    assert collect_rows(counts_df) == [(accepted_df.count(), rejected_df.count())]


@pytest.mark.parametrize("block_bytes", ["200", "128m"])
def test_imported_lines_are_numbered_across_blocks(
    spark, tmp_path, settings, block_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    lines_by_file = {
        "long.csv": [HEADER, "", *("é" * (i * 7 % 150) for i in range(40))],
        **{f"short_{i}.csv": [HEADER, "same", "same"] for i in range(20)},
    }
    (tmp_path / "exports").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / "exports" / name).write_bytes("\r\n".join(lines).encode())
    ingest.import_csv_exports(spark, str(tmp_path / "exports"), str(tmp_path))
    assert_same_rows(
        tables.read_lines(spark, str(tmp_path)),
        [
            (name, *line)
            for name, lines in lines_by_file.items()
            for line in enumerate(lines, 1)
        ],
    )


def write_files(directory, contents):
    directory.mkdir(exist_ok=True)
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def load(spark, csv_dir, readings_path):
    """Load the long-format readings CSV, creating empty companion files for any that are missing."""
    for name in tables.COMPANIONS.values():
        (csv_dir / f"{name}.csv").touch()
    return loading.load_sources(
        OutputFolder(spark), str(csv_dir), {tables.READINGS: str(readings_path)}
    )


@pytest.mark.parametrize("block_bytes", ["4", "128m"])
def test_import_handles_line_endings_and_keeps_file_names(
    spark, tmp_path, settings, block_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    name = "A b+c%20é.csv"
    contents = {
        name: "\ufeffa\r\n\rb\n\ufeffc\f\u2028\r",
        "empty.csv": "",
        "mark.csv": "\ufeff",
    }
    lines_df = ingest.import_csv_exports(spark, write_files(tmp_path, contents))
    expected = ["a", "", "b", "\ufeffc\f\u2028"]
    assert_same_rows(lines_df, [(name, *line) for line in enumerate(expected, 1)])


def test_user_files_are_loaded_by_header_and_counted_per_delivery(spark, tmp_path):
    reversed_header = ",".join(reversed(RAW_SCHEMA.names))
    contents = {
        "x_long 1+[a].csv": f'\n{HEADER}\n1,AA,,,1,D0,5,1,1,1\n{HEADER}\n1,"BB,,,1,D0,1,1,1,1\n \n',
        "x_other.csv": f"{reversed_header}\r1,1,1,7,D1,1,,,AA,1\r1,1,1,8,D1,1,,,,2\r1,1,1,NA,D1,1,,,CC,1",
        "x_area.csv": "a;b\n1;2\n\n1;2\na;b\n",
        "x_people.csv": "a\n1",
        "empty.csv": "",
    }
    write_files(tmp_path / "in", contents)
    paths = [str(tmp_path / "in" / name) for name in contents]
    report_df = ingest.load_csv_deliveries(spark, paths, str(tmp_path))
    assert_same_rows(
        report_df,
        [
            ("x_long 1+[a].csv", "x", "long", 3, 2, 2, None),
            ("x_other.csv", "x", "long", 3, 1, 2, None),
            ("x_area.csv", "x", "companion", 2, 0, 2, True),
            ("x_people.csv", "x", "companion", 1, 0, 2, False),
            ("empty.csv", "empty.csv", "companion", 0, 0, 0, True),
        ],
    )
    stored_df = spark.read.parquet(str(tmp_path / "loaded_records"))
    assert_same_rows(
        csv_lines.get_accepted_rows(stored_df).select("area_pct"),
        [(5.0,), (7.0,), (8.0,)],
    )
    stored_lines = collect_rows(stored_df.select("file_name", "line_text"))
    assert ("x_other.csv", "1,1,1,NA,D1,1,,,CC,1") in stored_lines


def test_csv_round_trip_preserves_values(spark, awkward_dir, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    texts = ["\n", "a\r\n\r\nb", 'a\r"b",\n', "\n,,,1,D0,1,1,1,1\n"]
    extreme_rows = [
        raw_row(area=float(text)) for text in ("nan", "inf", "-inf", "1e-300")
    ]
    multiline_rows = [
        raw_row(state, level=level) for state in texts for level in ("D0", *texts)
    ]
    raw_df = tables.read_raw(spark, awkward_dir).union(
        make_raw_table(spark, extreme_rows + multiline_rows)
    )
    csv_files.csv_writer(raw_df).csv(str(tmp_path / "long.csv"))
    assert_same_rows(load(spark, tmp_path, tmp_path / "long.csv").raw, raw_df)


@pytest.mark.parametrize("block_bytes", ["100", "128m"])
def test_every_record_is_loaded_or_quarantined_and_counted(
    spark, tmp_path, settings, block_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": block_bytes})
    valid = "1,AA,,,1,D0,1,1,1,1"
    multiline = '1,"two\nlines",,,1,D0,1,1,1,1'
    reasons = {
        '1,"AA,,,1,D0,1,1,1,1': "field_count",
        'AA",,,1,D0,1,1,1,1': "field_count",
        "1,AA,,,1,D0,1,12,480.5,1,1": "field_count",
        "1,AA,,,1,D0,12.5%,1,1,1": "bad_value",
        "export failed": "field_count",
    }
    lines = [
        HEADER,
        multiline,
        *(line for invalid in reasons for line in (invalid, valid, valid)),
        multiline,
    ]
    companion_csv = 'a,b\n1,"x\ny"\n2,z'
    write_files(
        tmp_path, {"own.csv": "\n".join(lines), "drought_pop_pct.csv": companion_csv}
    )
    sources = load(spark, tmp_path, tmp_path / "own.csv")
    assert_same_rows(
        sources.raw.select("state_abb"), [("AA",)] * 10 + [("two\nlines",)] * 2
    )
    quarantine_df = sources.checked.filter("status = 'quarantined'")
    assert dict(collect_rows(quarantine_df.select("line_text", "reason"))) == reasons
    assert collect_rows(sources.reports()["record_counts"]) == [(12, 5)]
    assert sources.companions["pop_pct"].count() == 2


def test_large_file_is_read_by_multiple_tasks(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    write_files(tmp_path, {"own.csv": HEADER + "\n1,AA,,,1,D0,1,1,1,1" * 1_000})
    sources = load(spark, tmp_path, tmp_path / "own.csv")
    assert sources.raw.count() == 1_000 and len(sources.checked.inputFiles()) == 5


def test_status_partitioned_write_avoids_sort(spark, tmp_path):
    records = ["1,AA,,,1,D0,1,1,1,1", "export failed", "", ",,,,,,,,,"] * 100
    write_files(tmp_path, {"own.csv": "\n".join([HEADER, *records])})
    with executed_plans(spark, tmp_path) as plans:
        sources = load(spark, tmp_path, tmp_path / "own.csv")
    assert_same_rows(sources.raw.select("state_abb"), [("AA",), (None,)] * 100)
    assert collect_rows(sources.reports()["record_counts"]) == [(200, 100)]
    partition_dirs = sorted(
        file.split("/")[-2] for file in sources.checked.inputFiles()
    )
    assert partition_dirs == ["status=accepted", "status=quarantined"]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    (write_plan,) = (plan for plan in plans if "WriteFiles" in plan)
    assert "Sort [status" not in write_plan


@pytest.mark.parametrize("verbatim", [False, True])
def test_record_validation_codegen_stays_under_jit_method_size_limit(
    spark, tmp_path, settings, capsys, verbatim
):
    settings({"spark.sql.adaptive.enabled": "false"})
    csv_dir = write_files(tmp_path, {"own.csv": HEADER + "\n1,AA,,,1,D0,1,1,1,1"})
    lines_df = csv_files.read_text_lines(spark, csv_dir)
    records_df = csv_records.get_data_lines(
        lines_df, csv_records.find_headers(lines_df)
    )
    csv_lines.validate_records(records_df, verbatim).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


def test_cr_delimited_file_is_split_and_multiline_records_reassembled(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    states = ["a\rb", "a\r\n\r\nb", "a\n\rb", *["AA"] * 300] * 3
    text = (
        HEADER + "\r\n" + "\r".join(f'1,"{state}",,,1,D0,1,1,1,1' for state in states)
    )
    csv_dir = write_files(tmp_path / "long", {"a b+%20.csv": text})
    (file,) = csv_files.list_files(spark, csv_dir).first()
    assert (
        csv_files.read_lines_with_endings(spark, csv_dir, [file])
        .select("block")
        .distinct()
        .count()
        == 5
    )
    compressed = gzip.compress(f'{HEADER}\n1,"c\nd",,,1,D0,1,1,1,1'.encode())
    (tmp_path / "long" / "other.csv.gz").write_bytes(compressed)
    loaded_df = load(spark, tmp_path, csv_dir).raw.select("state_abb")
    assert_same_rows(loaded_df, [(state,) for state in [*states, "c\nd"]])


def test_columns_are_resolved_by_name_or_inferred(spark, tmp_path):
    header = ",".join(["note", *reversed(RAW_SCHEMA.names)])
    text = f"{header}\nNA,4,3,2,1.5,None,1,,,AA,7"
    write_files(tmp_path, {"own.csv": text, "few.csv": "map_date\n1,2"})
    typed_df = load(spark, tmp_path, tmp_path / "own.csv").raw
    assert collect_rows(typed_df) == [(7, "AA", None, None, 1, "None", 1.5, 2, 3, 4)]
    inferred = dict(
        csv_files.read_with_inferred_schema(spark, str(tmp_path / "own.csv")).dtypes
    )
    assert (
        inferred.items()
        >= {"map_date": "int", "area_pct": "double", "note": "string"}.items()
    )
    with pytest.raises(ValueError, match="lacks the columns state_abb, valid_start"):
        load(spark, tmp_path, tmp_path / "few.csv")


def test_row_count_mismatch_is_reported_without_failing(spark, tmp_path):
    keys = ["20120103,AA", "20120103,AA ", ",AA", '20120103,""', "20120103,"]
    long_lines = [
        f"{key},,,1,{level},1,1,1,1" for key in keys for level in ("None", "D0")
    ]
    (tmp_path / "drought_readings.csv").write_text("\n".join([HEADER, *long_lines]))
    row_counts = {"area_pct": 5, "area_total": 6, "pop_pct": 4, "pop_total": 0}
    for measure, n_rows in row_counts.items():
        wide_lines = [",".join(COMPANION_SCHEMA.names), *[",,,,,,,"] * n_rows]
        (tmp_path / f"drought_{measure}.csv").write_text("\n".join(wide_lines))
    assert_same_rows(
        quality.reconcile_csv_sources(spark, str(tmp_path)),
        [(measure, 5, n_rows, n_rows == 5) for measure, n_rows in row_counts.items()],
    )
