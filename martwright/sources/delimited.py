"""Lossless reading and writing of delimited text files with a header."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from martwright.folders import escape_glob, materialized
from martwright.operators.joins import lookup_join
from martwright.operators.measures import RunningSum
from martwright.operators.windows import WindowDefinition, with_windows
from martwright.sources.tables import create_literal_df

_QUOTE = '"'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# The low 33 bits of a monotonically increasing ID hold the row index within its partition.
_ROW_INDEX_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class Dialect:
    """Format options for a UTF-8 file. Values are quoted as needed, with embedded quotes doubled.

    `padding` is the number of trailing empty fields per line, as found in spreadsheet exports.
    `line_end` applies to writes; reads accept both LF and CRLF.
    """

    separator: str = ","
    line_end: str = "\n"
    byte_order_mark: bool = False
    padding: int = 0
    skip_blank_lines: bool = True


def read_delimited(
    spark: SparkSession, path: str, schema: str, dialect: Dialect
) -> DataFrame:
    """Read delimited files, mapping fields to `schema` by position and ignoring headers.

    An unquoted empty field is null and a quoted one is an empty string. A line with the wrong
    number of fields, or a value that does not match its column's type, fails the job.

    The raw lines are eagerly scanned once to choose each file's read options. Files are split
    across tasks by size, unless they contain multiline values. A multiline file is parsed by a
    single task, and all its records must use the same line ending as its header.
    """
    data_schema = StructType.fromDDL(schema)
    padding = [
        StructField(f"_padding_{n}", StringType()) for n in range(dialect.padding)
    ]
    files_by_line_end = defaultdict(list)
    for file in _describe_files(spark, path).collect():
        files_by_line_end[file.header_end if file.has_breaks else None].append(file)
    dfs = []
    for line_end, files in files_by_line_end.items():
        reader = spark.read.schema(StructType(data_schema.fields + padding)).options(
            sep=dialect.separator,
            escape=_QUOTE,
            header=True,
            mode="FAILFAST",
            columnPruning=False,
            # The default nullValue is "", which would turn quoted empty strings into nulls.
            nullValue=uuid.uuid4().hex,
        )
        if line_end:
            # Without an explicit lineSep, the parser would normalize line breaks inside quotes.
            reader = reader.options(multiLine=True, lineSep=line_end)
        df = reader.csv([escape_glob(unquote(file.file_path)) for file in files])
        _check_line_ends(df, files, line_end, dialect)
        dfs.append(df.select(*data_schema.names))
    return reduce(DataFrame.union, dfs) if dfs else create_literal_df(spark, [], schema)


@contextmanager
def numbered_lines(lines: DataFrame, column: str) -> Iterator[DataFrame]:
    """Add 1-based line numbers to freshly read lines, ordered by file name and position in file.

    The result is valid only inside the `with` block. Only one row per file split is shuffled;
    each line's number is computed from its split's offset.
    """
    split_cols = {"_file": input_file_name(), "_split": input_file_block_start()}
    agg_exprs = count("*").alias("_lines"), F.max("_id").alias("_last")
    tagged_df = lines.withColumns({**split_cols, "_id": monotonically_increasing_id()})
    with materialized(tagged_df) as df:
        stats = df.groupBy(*split_cols).agg(*agg_exprs)
        stats = with_windows(
            stats,
            WindowDefinition([], list(split_cols), _lines_so_far=RunningSum("_lines")),
        )
        line_num = col("_lines_so_far") - (col("_last") - col("_id"))
        yield lookup_join(df, stats, list(split_cols)).select(
            line_num.alias(column), *lines.columns
        )


def write_delimited(df: DataFrame, path: str, dialect: Dialect) -> None:
    """Write one file with a header per partition of `df` under `path`, which must not exist.

    Lines are formatted manually because Spark's CSV writer cannot emit a byte order mark and
    normalizes line breaks inside values to match the line ending.
    """
    padding = dialect.separator * dialect.padding
    header = dialect.separator.join(df.columns) + padding + dialect.line_end
    if dialect.byte_order_mark:
        header = _BYTE_ORDER_MARK + header
    fields = [
        _format_field(col(name).cast("string"), dialect.separator)
        for name in df.columns
    ]
    line = concat(concat_ws(dialect.separator, *fields), lit(padding))
    # The explode prevents Spark from assigning IDs to literal rows before partitioning them.
    lines = df.select(explode(array(line)).alias("line"))
    is_first_row = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    output_df = lines.select(concat(when(is_first_row, header).otherwise(""), "line"))
    output_df.write.option("maxRecordsPerFile", 0).text(path, lineSep=dialect.line_end)


def _describe_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row of line statistics per non-empty file (smaller than Spark's file listing)."""
    line = col("value")
    lines = spark.read.text(path, lineSep="\n")
    tagged_df = lines.select(
        line, "_metadata.*", monotonically_increasing_id().alias("id")
    )
    # Pack the line ID with a CRLF flag in the lowest bit.
    packed_id = 2 * col("id") + line.endswith("\r").cast("int")
    first_split_packed_id = when(col("file_block_start") == 0, packed_id)
    odd_quotes = (
        octet_length(line) - octet_length(replace(line, lit(_QUOTE)))
    ) % 2 == 1
    return tagged_df.groupBy("file_path").agg(
        when(F.min(first_split_packed_id) % 2 == 1, "\r\n")
        .otherwise("\n")
        .alias("header_end"),
        bool_or(odd_quotes | line.rlike("(?s)\r.")).alias("has_breaks"),
        count_if(line.rlike(r"\A[\x00-\x20]*\z")).alias("blank"),
        count_if(line.endswith("\r")).alias("crlf"),
        count_if(line.endswith(f"\r{_QUOTE}")).alias("quoted_returns"),
    )


def _check_line_ends(
    df: DataFrame, files: Sequence[Row], line_end: str | None, dialect: Dialect
) -> None:
    """Raise on disallowed blank lines or mixed line endings that the parser silently accepts.

    Occurrences inside quoted values are allowed.
    """

    def compute_sum(expr: Column) -> int:
        return df.select(F.sum(expr.cast("int"))).first()[0] or 0

    if not dialect.skip_blank_lines and (
        blank_count := sum(file.blank for file in files)
    ):
        values = concat_ws(_QUOTE, *df.columns)
        if blank_count > compute_sum(
            regexp_count(values, lit(r"\n(?=[\x00-\x09\x0B-\x20]*\n)"))
        ):
            raise ValueError("A file has a blank line.")
    if line_end == "\n" and any(file.crlf for file in files):
        trailing_cr_count = compute_sum(
            col(df.columns[-1]).cast("string").endswith("\r")
        )
        if trailing_cr_count > sum(file.quoted_returns for file in files):
            raise ValueError(
                "A file with line breaks inside values mixes LF and CRLF line ends."
            )


def _format_field(text: Column, separator: str) -> Column:
    needs_quotes = text == ""
    for special_char in (separator, _QUOTE, "\r", "\n"):
        needs_quotes |= text.contains(special_char)
    quote = lit(_QUOTE)
    quoted = concat(quote, replace(text, quote, lit(_QUOTE * 2)), quote)
    return when(text.isNull(), "").when(needs_quotes, quoted).otherwise(text)
