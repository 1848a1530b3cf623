"""Tests that delimited files round-trip losslessly and malformed files fail to load."""

from __future__ import annotations

import codecs

import pytest
from py4j.protocol import Py4JJavaError

from martwright.plans.personnel import export
from martwright.sources.delimited import (
    Dialect,
    numbered_lines,
    read_delimited,
    write_delimited,
)
from tests.messy_data import EDGE_CASE_STRINGS
from tests.support import assert_rows_equal, settings, table

SCHEMA = "a string, n int, b string"


@pytest.mark.parametrize(
    "dialect", [Dialect(), export.FILE_DIALECT], ids=["plain", "spreadsheet"]
)
def test_round_trip_preserves_edge_case_values(spark, tmp_path, dialect):
    values = [None, "x" * 100_000, '"\r\n"', "\x00", "\t", *EDGE_CASE_STRINGS]
    rows = [(value, n, value) for n, value in enumerate(values)] + [(None, None, None)]
    output_dir = str(tmp_path / "files")
    write_delimited(table(spark, SCHEMA, rows).repartition(3), output_dir, dialect)
    assert_rows_equal(read_delimited(spark, output_dir, SCHEMA, dialect), rows)


def test_each_export_file_has_bom_header_and_padding(spark, tmp_path):
    df = table(spark, export.FILE_SCHEMA, [tuple("abcdefghij")] * 2)
    export.write_export_files(df, str(tmp_path / "files"))
    contents = [path.read_bytes() for path in (tmp_path / "files").glob("part-*")]
    padding = ";" * 16 + "\r\n"
    expected_text = ";".join(export.FIELDS) + padding + ";".join("abcdefghij") + padding
    assert contents == [codecs.BOM_UTF8 + expected_text.encode()] * 2


def test_reads_fields_by_position_ignoring_header(spark, tmp_path):
    lines = ["\ufeffИмя;Дата" + ";" * 24, '"A ""B""; C";"";c' + ";" * 23]
    (tmp_path / "export.csv").write_bytes("\r\n".join(lines).encode())
    df = export.read_export_files(spark, str(tmp_path))
    assert_rows_equal(df, [('A "B"; C', None, "c", *[None] * 7)])


@pytest.mark.parametrize("separators", [9, 24, 26])
def test_rejects_line_with_wrong_field_count(spark, tmp_path, separators):
    (tmp_path / "export.csv").write_bytes(f"header\r\na{';' * separators}\r\n".encode())
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        export.read_export_files(spark, str(tmp_path)).select("email").collect()


def test_rejects_value_with_wrong_type(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("a,n,b\nx,seven,y\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_delimited(spark, str(tmp_path), SCHEMA, Dialect()).collect()


def test_lines_are_numbered_by_file_name_then_position(spark, tmp_path):
    for name, numbers in {"b": [3, 4, 5, 6], "a": [1, 2], "c": [], "d": [7]}.items():
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{n}\n" for n in ["n", *numbers])
        )
    with numbered_lines(
        read_delimited(spark, str(tmp_path), "n int", Dialect()), "line"
    ) as numbered_df:
        assert_rows_equal(numbered_df, [(n, n) for n in range(1, 8)])


@pytest.mark.parametrize("end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_lf_and_crlf_produce_same_rows(spark, tmp_path, end):
    lines = [
        "a,n,b",
        "x,1,Paris",
        "x,2,",
        '"a\r\nb",3,"c\nd"',
        'x,4,"e\r"',
        'x,5,""',
        "x,6,",
    ]
    (tmp_path / "rows.csv").write_bytes(end.join([*lines, ""]).encode())
    assert_rows_equal(
        read_delimited(spark, str(tmp_path), SCHEMA, Dialect()),
        [
            *[("x", 1, "Paris"), ("x", 2, None), ("a\r\nb", 3, "c\nd")],
            *[("x", 4, "e\r"), ("x", 5, ""), ("x", 6, None)],
        ],
    )


def test_reads_directory_with_mixed_line_endings_and_multiline_files(spark, tmp_path):
    contents = {
        "a [1] 100%.csv": "n,t\n1,x\r\n2,\n\n",
        "b.csv": 'n,t\r\n3,"x\ny"\r\n',
        "c.csv": 'n,t\n4,"x\r\ny"\n',
        "d.csv": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    df = read_delimited(spark, str(tmp_path), "n int, t string", Dialect())
    with numbered_lines(df, "line") as numbered_df:
        assert_rows_equal(
            numbered_df, [(1, 1, "x"), (2, 2, None), (3, 3, "x\ny"), (4, 4, "x\r\ny")]
        )


def test_rejects_multiline_file_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(b'n,t\n1,"x\ny"\n2,Paris\r\n')
    with pytest.raises(ValueError, match="mixes LF and CRLF"):
        read_delimited(spark, str(tmp_path), "n int, t string", Dialect())


def test_file_without_multiline_values_is_splittable_and_numbered_in_order(
    spark, tmp_path
):
    lines = ["n,t", *(f'{n},"a,""b"""' for n in range(1, 3001))]
    (tmp_path / "rows.csv").write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        df = read_delimited(spark, str(tmp_path), "n int, t string", Dialect())
        assert df.selectExpr("spark_partition_id()").distinct().count() > 5
        with numbered_lines(df, "line") as numbered_df:
            assert_rows_equal(numbered_df, [(n, n, 'a,"b"') for n in range(1, 3001)])


def test_rejects_blank_export_line_unless_inside_quoted_value(spark, tmp_path):
    line = '"a\r\n\r\nb"' + ";" * 25 + "\r\n"
    (tmp_path / "export.csv").write_bytes(f"header\r\n{line}".encode())
    assert export.read_export_files(spark, str(tmp_path)).count() == 1
    (tmp_path / "export.csv").write_bytes(f"header\r\n{line}\r\n{line}".encode())
    with pytest.raises(ValueError, match="blank line"):
        export.read_export_files(spark, str(tmp_path))
