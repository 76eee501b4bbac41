"""Test reading source files, using synthetic data that includes deliberately malformed input."""

import gzip
import random
from decimal import Decimal

import pytest

from labledger import SchemaError, Store
from labledger.session import temporary_settings
from labledger.sources import dump, lookups
from labledger.sources.csv_files import WHOLE_FILE_BYTES, CsvFiles
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    FILE_SCHEMA,
    SHEET_SCHEMA,
    make_dump,
    order,
    collect_rows,
    table,
    collect_values,
)

HEADER = ",".join(dump.REQUIRED_HEADERS)
FIFTEEN_FIELD_ROW = "007" + "," * 14 + "5"


def exports(spark, *contents):
    files = [(n, f"{n}.csv", content) for n, content in enumerate(contents, start=1)]
    return CsvFiles.from_table(table(spark, files, FILE_SCHEMA))


@pytest.fixture
def split_above(monkeypatch):
    return lambda size: monkeypatch.setattr(
        "labledger.sources.csv_files.WHOLE_FILE_BYTES", size
    )


@pytest.mark.parametrize("size", [WHOLE_FILE_BYTES, 2500, 0])
def test_whole_file_and_split_reads_match(spark, tmp_path, split_above, size):
    contents = [
        content for *_, content in generate_edge_case_tables(seed=2)["dump_files"]
    ]
    for n, content in enumerate(contents):
        (tmp_path / f"branch é+ {n:02d}.csv").write_bytes(content.encode())
    table_files = exports(spark, *contents)
    expected = dump.ingest_dump_files(table_files)

    split_above(size)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        disk_files = CsvFiles.from_paths(spark, str(tmp_path))
    actual = dump.ingest_dump_files(disk_files)

    assert collect_rows(dump.validate_dump_files(disk_files)) == collect_rows(
        dump.validate_dump_files(table_files)
    )
    assert collect_rows(actual.rows) == collect_rows(expected.rows)
    assert collect_rows(dump.ingest_dump_files(table_files).rows) == collect_rows(
        expected.rows
    )
    quarantine_dfs = [
        result.quarantine.drop("file_name") for result in (actual, expected)
    ]
    assert collect_rows(quarantine_dfs[0]) == collect_rows(quarantine_dfs[1])


def test_quoted_field_can_span_multiple_splits(spark, tmp_path, split_above):
    split_above(0)
    remark = 'line, "quoted"\r\n\n' * 300
    escaped = remark.replace('"', '""')
    content = (
        f'{HEADER},Remarks\n{FIFTEEN_FIELD_ROW},"{escaped}"\n{FIFTEEN_FIELD_ROW},next'
    )
    (tmp_path / "dump.csv").write_bytes(content.encode())
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        files = CsvFiles.from_paths(spark, str(tmp_path))
    assert collect_values(dump.ingest_dump_files(files).rows, "remarks") == [
        remark,
        "next",
    ]


@pytest.fixture
def loaded_whole_and_split(spark, tmp_path, split_above):
    """Return a loader that asserts whole-file and split reads match.

    The loader returns the ingested rows and the quarantined records.
    """

    def load(*bodies):
        for n, body in enumerate(bodies):
            (tmp_path / f"{n:03d}.csv").write_bytes(
                f"Remarks,{HEADER}\n{body}".encode()
            )
        results = []
        for size in (WHOLE_FILE_BYTES, 0):
            split_above(size)
            with temporary_settings(
                spark, {"spark.sql.files.maxPartitionBytes": "300"}
            ):
                result = dump.ingest_dump_files(
                    CsvFiles.from_paths(spark, str(tmp_path))
                )
            quarantined = collect_rows(
                result.quarantine, "file_id", "record_no", "reason", "record"
            )
            results.append(
                (
                    collect_rows(result.rows, "file_id", "remarks", "order_number"),
                    quarantined,
                )
            )
        assert results[0] == results[1]
        return results[0]

    return load


def test_mid_field_quotes_are_literal_and_unclosed_fields_are_quarantined(
    loaded_whole_and_split, monkeypatch
):
    monkeypatch.setattr("labledger.sources.csv_files.MAX_RECORD_BYTES", 500)
    plain_lines, quote_line = "x\n" * 400, '5" tube\n'
    rows, quarantined = loaded_whole_and_split(
        plain_lines,
        quote_line + plain_lines,
        quote_line + plain_lines + quote_line,
        'x\n"open\nx\n',
        'x\n"open\nx\n"next",1\nx',
        f'x\n"open\r\n{plain_lines}',
    )
    assert rows == {
        **{
            (n, "x", None): count
            for n, count in enumerate([400, 400, 400, 1, 2, 1], start=1)
        },
        (2, '5" tube', None): 1,
        (3, '5" tube', None): 2,
    }
    assert quarantined == {
        (4, 2, "broken_quoting", '"open\nx'): 1,
        (5, 2, "broken_quoting", '"open\nx\n"next",1'): 1,
        (6, 2, "broken_quoting", '"open'): 1,
        (6, 2, "broken_quoting", "x"): 400,
    }


@pytest.mark.parametrize("size", [WHOLE_FILE_BYTES, 0])
def test_quarantines_every_line_of_oversized_record(
    spark, tmp_path, split_above, monkeypatch, size
):
    monkeypatch.setattr("labledger.sources.csv_files.MAX_RECORD_BYTES", 500)
    split_above(size)
    # Simulate broken quoting: one quoted field extends to a later quote, the other to end of file.
    unclosed = ['"open', *(f"é{n},1" if n % 7 else "" for n in range(200))]
    closed_late = [*unclosed, '"next",1']
    lines = [HEADER, "007", *closed_late, "008", *unclosed, ""]
    (tmp_path / "dump.csv").write_bytes("\r\n".join(lines).encode())
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        files = CsvFiles.from_paths(spark, str(tmp_path))
    result = dump.ingest_dump_files(files)

    assert result.quarantine.count() == len(closed_late) + len(unclosed)
    assert collect_rows(
        result.quarantine, "record_no", "line_offset", "reason", "record"
    ) == {
        (record_no, offset, "broken_quoting", line): 1
        for record_no, record in [(2, closed_late), (4, unclosed)]
        for offset, line in enumerate(record)
    }
    assert collect_rows(result.rows, "order_number") == {("007",): 1, ("008",): 1}
    assert collect_rows(dump.validate_dump_files(files), "n_records", "n_overlong") == {
        (4, 0): 1
    }


def test_whole_file_and_split_reads_match_on_random_input(loaded_whole_and_split):
    rng = random.Random(1)
    tokens = ['"', '""', ",", ',"', "\n", "\r\n", "\r", "a", "é"]
    rows, quarantined = loaded_whole_and_split(
        *("".join(rng.choices(tokens, k=600)) for _ in range(12))
    )
    assert len(rows) > 100 and len(quarantined) > 100


def test_reads_compressed_exports(spark, tmp_path):
    (tmp_path / "dump.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{FIFTEEN_FIELD_ROW}".encode())
    )
    df = dump.ingest_dump_files(CsvFiles.from_paths(spark, f"{tmp_path}/*.gz")).rows
    assert collect_rows(df, "order_number", "amount") == {("007", 5): 1}


def test_quarantines_invalid_files_and_records_with_reason(spark):
    valid_header_csv = f"{HEADER}\n{FIFTEEN_FIELD_ROW},surplus\n008\n"
    padded_header_csv = HEADER.replace("Country", " Country")
    unclosed_quote_csv = f'{HEADER},"Remarks\n{FIFTEEN_FIELD_ROW}'
    result = dump.ingest_dump_files(
        exports(
            spark,
            "",
            padded_header_csv,
            f"{HEADER},Region",
            valid_header_csv,
            unclosed_quote_csv,
        )
    )
    assert collect_rows(result.rows, "file_id", "order_number", "amount") == {
        (4, "008", None): 1
    }
    assert set(
        collect_rows(
            result.quarantine, "file_id", "reason", "missing_columns", "record"
        )
    ) == {
        (1, "empty", "|".join(dump.REQUIRED_HEADERS), None),
        (2, "missing_columns", "Country", None),
        (3, "reserved_column", "", None),
        (4, "overlong_record", "", f"{FIFTEEN_FIELD_ROW},surplus"),
        (5, "missing_columns", "|".join(dump.REQUIRED_HEADERS), None),
    }


@pytest.mark.parametrize("n_more", [1, 150])
def test_every_extra_header_becomes_a_column(spark, n_more):
    extra_cols = [f"z{n}" for n in range(n_more)]
    wide_csv = f"{HEADER},Ref. No,amount,{','.join(extra_cols)}\n{FIFTEEN_FIELD_ROW},1,2,{','.join(extra_cols)}"
    df = dump.ingest_dump_files(
        exports(spark, wide_csv, f"{HEADER}\n{FIFTEEN_FIELD_ROW}")
    ).rows
    assert set(
        collect_rows(df, "amount", "`Ref. No`", "extra_amount", *extra_cols)
    ) == {
        (5, "1", "2", *extra_cols),
        (5, None, None, *[None] * n_more),
    }


def test_archive_round_trip_preserves_values(spark, tmp_path):
    values = [
        " 007 ",
        'a "b", c',
        "\\",
        '\\"',
        '""',
        "\n",
        "a\r\nb",
        "a\rb",
        "#1",
        "\t",
        "नमूना 🧪",
    ]
    values += ["\N{BYTE ORDER MARK}x", "a\0b", "long " * 10_000]
    original_df = make_dump(
        spark, *(order(order_number=value, remarks=value) for value in values)
    )
    store = Store(spark, str(tmp_path))
    with store.draft() as draft:
        draft.replace(
            "archive", dump.with_source_headers(original_df).repartition(20), "csv"
        )
    assert collect_rows(
        dump.scan_order_dump(spark, store.paths("archive"))
    ) == collect_rows(original_df)


@pytest.mark.parametrize("multiline", [True, False])
def test_scans_export_with_uniform_schema(spark, tmp_path, multiline):
    records = ["007,N/A" + "," * 13 + '"1,200",x', "008, NA" + "," * 13 + "1.005,null"]
    (tmp_path / "dump.csv").write_text(
        "\r\n".join([f"{HEADER},Ref. No", *records]), "utf-8-sig"
    )
    df = dump.scan_order_dump(spark, str(tmp_path), multiline)
    assert set(
        collect_rows(df, "order_number", "patient_name", "amount", "`Ref. No`")
    ) == {
        ("007", None, None, "x"),
        ("008", " NA", Decimal("1.01"), None),
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_partitioned_scan_of_large_export_returns_same_rows(spark, tmp_path, line_end):
    ref_values = [
        '"a\nb"',
        '"a\r\n\r\nb"',
        '"a\rb"',
        '"""\n"","',
        '5" tube',
        " é ",
        '""',
        "x,y",
        "\\",
    ]
    records = [
        f"{n}{FIFTEEN_FIELD_ROW},{ref_values[n % len(ref_values)]}" for n in range(400)
    ]
    lines = [f"{HEADER},Ref. No", *records, "", "#short,row"]
    (tmp_path / "a large.csv").write_bytes(line_end.join(lines).encode("utf-8-sig"))
    (tmp_path / "small.csv").write_bytes(line_end.join(lines[:4]).encode())
    expected = collect_rows(dump.scan_order_dump(spark, str(tmp_path)))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with temporary_settings(spark, small_partition_conf):
        scanned_df = dump.scan_order_dump(spark, str(tmp_path))
        assert collect_rows(scanned_df) == expected
        assert (
            max(collect_rows(scanned_df.selectExpr("spark_partition_id()")).values())
            < 300
        )


def test_large_exports_handle_broken_quoting_and_header_mismatch_like_small_exports(
    spark, tmp_path
):
    records = [FIFTEEN_FIELD_ROW] * 200
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *records, '008,"open', *records])
    )
    expected = collect_rows(dump.scan_order_dump(spark, str(tmp_path)))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert collect_rows(dump.scan_order_dump(spark, str(tmp_path))) == expected
        reversed_header = ",".join(reversed(dump.REQUIRED_HEADERS))
        (tmp_path / "b.csv").write_text("\n".join([reversed_header, *records]))
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            dump.scan_order_dump(spark, str(tmp_path)).collect()


def test_scan_reports_missing_header(spark, tmp_path):
    (tmp_path / "dump.csv").write_text(HEADER.replace("TimeStamp", "Timestamp"))
    with pytest.raises(SchemaError, match="Sample Collection TimeStamp"):
        dump.scan_order_dump(spark, str(tmp_path))


def test_scan_lookup_preserves_file_and_row_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Doctor Name ,region\nD2,x\n")
    (tmp_path / "b.csv").write_text("Doctor Name ,region\nD3,x\nNA,x\nD1,x\n")
    lookup_df = lookups.scan_lookup(spark, str(tmp_path))
    assert set(collect_rows(lookups.normalize_lookup(lookup_df, "physician"))) == {
        (row_no, name, None, None)
        for row_no, name in enumerate(["D2", "D3", None, "D1"], start=1)
    }
    with pytest.raises(SchemaError, match="created_by"):
        lookups.normalize_lookup(lookup_df, "creator")


def test_rejected_sheets_report_reason_and_missing_columns(spark):
    sheets = [
        (1, "creator", "a.csv", "Email-Id,ASM\na,b"),
        (2, "team", "b.csv", "Doctor Name\nD1"),
        (3, "physician", "c.csv", "Doctor Name\nD1,surplus\nD2"),
    ]
    files = lookups.parse_sheets(
        CsvFiles.from_table(table(spark, sheets, SHEET_SCHEMA))
    )
    assert collect_rows(lookups.load_lookup_sheets(files)) == {
        (3, 1, "physician", "D2", None, None): 1
    }
    assert set(
        collect_rows(
            lookups.rejected_sheets(files), "file_id", "reason", "missing_columns"
        )
    ) == {
        (1, "missing_columns", "Email - Id|Region"),
        (2, "unknown_kind", ""),
        (3, "overlong_record", ""),
    }
