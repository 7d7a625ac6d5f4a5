"""Tests for reading export files. All malformed records and fields are synthetic."""

import csv
import gzip
import io
import zipfile
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import HEADER, SMALL_SHOP_CSV, build_small_shop
from tests.compare import assert_same_rows
from tillwise.errors import MissingColumnsError, MissingInputError, UnreadableInputError
from tillwise.functions import fields
from tillwise.plans.materialize import create_small_df
from tillwise.schemas import EXPORT_ARCHIVE, EXPORT_LINES, TEXT, schema
from tillwise.sources import exports
from tillwise.sources.export_files import read_export_lines, unpack_archive
from tillwise.sources.headed_exports import read_by_header

VALID_LINE = "I1,A,jug,2,2023-09-04 13:16:00,1.5,7,UK"
INVALID_NUMBERS = [
    "NaN",
    "inf",
    "2,50",
    "6 pcs",
    "#N/A",
    "+1",
    "1.",
    ".5",
    "1e3",
    "\t1",
    "１",
    " ",
]

INTEGER_CASES = {
    " 12 ": 12,
    "17850.0": 17850,
    "-2.9": -2,
    "0" * 50 + "3": 3,
    "9223372036854775807.9": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    "9223372036854775808": None,
    **dict.fromkeys(INVALID_NUMBERS),
}
PRICE_CASES = {
    "2.5": Decimal("2.5"),
    "0.00005": Decimal("0.0001"),
    "0.00004" + "9" * 60: Decimal(0),
    "-1.00005": Decimal("-1.0001"),
    "9999999999.99994": Decimal("9999999999.9999"),
    "9999999999.99995": None,
    **dict.fromkeys(INVALID_NUMBERS),
}
TIMESTAMP_CASES = {
    " 2023-09-04 13:16:05 ": datetime(2023, 9, 4, 13, 16, 5),
    "9/4/2023 8:06": datetime(2023, 9, 4, 8, 6),
    "02/29/2024 00:00": datetime(2024, 2, 29),
    "3/12/2023 2:30": datetime(2023, 3, 12, 2, 30),
    **dict.fromkeys(["2023-02-30 10:00:00", "13/1/2023 1:00", "2023-01-01 24:00:00"]),
    **dict.fromkeys(
        ["2023-01-01 23:59:60", "2023-01-01", "2023-01-01T10:00:00", "########"]
    ),
}


def _parse_lines(spark, raw_lines):
    return exports.parse_records(
        create_small_df(spark, [("f", line) for line in raw_lines], EXPORT_LINES)
    )


@pytest.mark.parametrize(
    ("parser", "cases"),
    [
        (fields.parse_whole_number, INTEGER_CASES),
        (fields.parse_price, PRICE_CASES),
        (fields.parse_timestamp, TIMESTAMP_CASES),
    ],
)
def test_parses_valid_fields_and_returns_null_for_invalid(spark, parser, cases):
    df = create_small_df(spark, [(text,) for text in cases], schema(text=TEXT))
    assert dict(df.select("text", parser(F.col("text"))).collect()) == cases


def test_classifies_lines_as_skipped_malformed_or_parsed(spark):
    expected = {
        **dict.fromkeys([None, "", HEADER, "InvoiceNo,"], exports.SKIPPED),
        **dict.fromkeys(
            [VALID_LINE, ",,,,,,,", VALID_LINE.replace("jug", "jug\\")], exports.PARSED
        ),
        VALID_LINE.replace("jug", '"' + 'a"",' * 50_000 + '"'): exports.PARSED,
        **dict.fromkeys(
            [" ", VALID_LINE + ",x", VALID_LINE[:12], VALID_LINE.replace(",", ";")],
            exports.MALFORMED,
        ),
        **{
            VALID_LINE.replace("jug", field): exports.MALFORMED
            for field in ('"jug', '12"', ' "jug"')
        },
    }
    assert (
        dict(_parse_lines(spark, expected).select("raw_line", "status").collect())
        == expected
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text('ab,"\\ é📦', max_size=8), min_size=30, max_size=60))
def test_csv_text_round_trip(spark, texts):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [text, text, text, 1, "", 1, 1, text] for text in texts
    )
    parsed = exports.select_parsed_lines(
        _parse_lines(spark, buffer.getvalue().splitlines())
    )
    actual = parsed.select("invoice_id", "product_id", "description", "country")
    assert_same_rows(actual, [(text or None,) * 4 for text in texts])


def test_audit_distinguishes_blank_from_unparseable_fields(spark):
    raw_lines = [
        HEADER,
        VALID_LINE,
        "junk",
        'I,A,,,"",,,',
        "I,A,, ,soon,1,1,",
        "I,A,,1,,NaN,x,",
    ]
    records = _parse_lines(spark, raw_lines)
    assert_same_rows(exports.audit_files(records), [("f", 6, 1, 1, 4, 1, 2)])
    assert_same_rows(exports.select_malformed_lines(records), [("f", "junk")])


def test_reads_mixed_line_endings_boms_and_compression(spark, tmp_path):
    records = SMALL_SHOP_CSV.splitlines()
    (tmp_path / "later").mkdir()
    (tmp_path / "desk 1+2%.csv").write_text(
        "\r\n".join([HEADER, *records[:9], ""]), "utf-8-sig"
    )
    (tmp_path / "later" / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(records[9:]).encode())
    )

    assert_same_rows(
        exports.load_exports(spark, str(tmp_path)).lines, build_small_shop(spark)
    )
    file_names = read_export_lines(spark, str(tmp_path)).select("file_name").distinct()
    assert_same_rows(file_names, [("desk 1+2%.csv",), ("b.csv.gz",)])


def test_archive_round_trip_preserves_file_names(spark, tmp_path):
    rows = [
        (1, "a.csv", VALID_LINE),
        (2, "A.csv", VALID_LINE),
        (3, "", "x"),
        (4, "süd/=%2B *.csv", " y "),
    ]
    archive = create_small_df(
        spark, [*rows, (5, "long" * 63, VALID_LINE)], EXPORT_ARCHIVE
    )
    unpack_archive(archive, str(tmp_path / "files"))
    actual = read_export_lines(spark, str(tmp_path / "files"))
    assert_same_rows(actual, archive.drop("record_id"))


@pytest.mark.parametrize("read", [exports.load_exports, read_by_header])
def test_missing_and_unreadable_input_raise_different_errors(spark, tmp_path, read):
    for input_dir in (tmp_path / "absent", tmp_path):
        with pytest.raises(MissingInputError):
            read(spark, str(input_dir))
    (tmp_path / "book.xlsx").write_bytes(b"PK\x03\x04\xff\xfe\x80")
    with pytest.raises(UnreadableInputError):
        read(spark, str(tmp_path))


@pytest.mark.parametrize("read", [exports.load_exports, read_by_header])
@pytest.mark.parametrize("good_lines", [10, 1000])
@pytest.mark.parametrize("name", ["packed.xlsx", "stored.xlsx", "wide.csv"])
def test_error_identifies_unreadable_file_among_valid_input(
    spark, tmp_path, read, good_lines, name
):
    (tmp_path / "good.csv").write_text("\n".join([HEADER, *[VALID_LINE] * good_lines]))
    content = "\n".join([HEADER, *[VALID_LINE] * 100])
    if name == "wide.csv":
        (tmp_path / name).write_text(content, "utf-16-le")
    else:
        compression = (
            zipfile.ZIP_DEFLATED if name == "packed.xlsx" else zipfile.ZIP_STORED
        )
        with zipfile.ZipFile(tmp_path / name, "w", compression) as archive:
            archive.writestr("sheet", content)
    with pytest.raises(
        UnreadableInputError, match=f": {name} is not a CSV file in UTF-8$"
    ):
        read(spark, str(tmp_path))


def test_quarantines_malformed_records_but_rejects_reordered_header(spark, tmp_path):
    dirty_lines = [
        VALID_LINE.replace("jug", "pich\xe9"),
        "\0\0\0",
        f"{HEADER},x",
        HEADER[:70],
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, VALID_LINE, *dirty_lines, VALID_LINE]), "latin-1"
    )
    result = exports.load_exports(spark, str(tmp_path))
    assert (result.lines.count(), result.malformed.count()) == (2, 2)

    reordered_header = HEADER.replace(
        "Quantity,InvoiceDate,UnitPrice", "UnitPrice,InvoiceDate,Quantity"
    )
    (tmp_path / "b.csv").write_text(f"{reordered_header}\n{VALID_LINE}")
    with pytest.raises(UnreadableInputError, match="b.csv has other columns"):
        exports.load_exports(spark, str(tmp_path))


def test_applies_per_file_header_to_all_input_splits(spark, tmp_path):
    header = 'Country,"till, no.",CustomerID,Quantity,InvoiceDate,UnitPrice,StockCode,InvoiceNo'
    records = ['UK,"4""a",7,20,9/4/2023 13:16,1.5,A,I2'] * 300 + [header, "cut,off", ""]
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{VALID_LINE}\n")
    (tmp_path / "b.csv").write_text("\r\n".join([header, *records]), "utf-8-sig")
    (tmp_path / "nothing.csv").touch()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        actual = read_by_header(spark, str(tmp_path))
        common = (datetime(2023, 9, 4, 13, 16), Decimal("1.5"), 7, "UK")
        expected = [
            ("I1", "A", "jug", 2, *common, None),
            *[("I2", "A", None, 20, *common, '4"a')] * 300,
        ]
        assert actual.columns[8:] == ["till, no."]
        assert_same_rows(actual, expected)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    ("first_line", "error", "message"),
    [
        (
            HEADER.replace("Quantity", "Qty"),
            MissingColumnsError,
            "b.csv lacks column Quantity$",
        ),
        (VALID_LINE, MissingColumnsError, "b.csv lacks column InvoiceNo, StockCode"),
        (f"{HEADER},country", UnreadableInputError, "b.csv has a column country"),
    ],
)
def test_invalid_header_error_reports_file_and_column(
    spark, tmp_path, first_line, error, message
):
    (tmp_path / "a.csv").write_text(f"{HEADER}\n{VALID_LINE}")
    (tmp_path / "b.csv").write_text(f"{first_line}\n{HEADER}\n{VALID_LINE}")
    with pytest.raises(error, match=message):
        read_by_header(spark, str(tmp_path))
