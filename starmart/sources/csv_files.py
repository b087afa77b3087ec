"""CSV reading, parsing and writing.

A daily drop has a single header and may be very large, so `scan_csv` uses Spark's CSV reader.
An archive holds many smaller files with their own headers, which that reader does not support.
`explode_records` parses each of those files within the task that holds its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    assert_true,
    bool_and,
    btrim,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get,
    input_file_name,
    isnotnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from starmart.sources.files import LayoutError, require_files

# Null markers written by spreadsheets and DataFrame libraries, in addition to the empty string.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

BYTE_ORDER_MARK = "\ufeff"

# Column where Spark stores the raw record when its field count differs from the header's.
CORRUPT_RECORD_COLUMN = "_ragged_line"
HAS_EXTRA_FIELDS = "_has_surplus"
# Columns with an empty header are named with this prefix and their zero-based index.
UNNAMED_PREFIX = "Unnamed: "

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]++(?=\r?\n|\z)'
_RECORD_PATTERN = rf"(?!\A{BYTE_ORDER_MARK}|\r?\n|\z)(?:{_UNQUOTED_LINE_PATTERN}|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def scan_csv(
    spark: SparkSession, path: str, sep: str = ",", multiline: bool = False
) -> DataFrame:
    """Read CSV files that share a header. All columns are strings, so IDs keep leading zeros.

    Null tokens and missing trailing fields become null. Fails on a missing path, mismatched
    headers, or a record with more fields than the header, even if the extra fields are empty.

    Large files are split across tasks unless a field contains a line break or `multiline` is set.
    In files with CRLF line endings, Spark normalizes a CRLF inside a quoted field to LF.
    """
    error_message = concat(
        lit("A record has more cells than its header: "), input_file_name()
    )
    records_df = scan_csv_permissive(spark, path, sep, multiline)
    return records_df.filter(
        assert_true(~col(HAS_EXTRA_FIELDS), error_message).isNull()
    ).drop(HAS_EXTRA_FIELDS)


def scan_csv_permissive(
    spark: SparkSession, path: str, sep: str = ",", multiline: bool = False
) -> DataFrame:
    """Like `scan_csv`, but flag records with extra fields in `HAS_EXTRA_FIELDS` without failing."""
    require_files(spark, path)
    layout = _inspect_lines(spark, path, sep)
    if layout.header is None:
        raise LayoutError(f"There is no header in {path}")
    if layout.headers_differ:
        raise LayoutError(f"A file's header does not conform to the others in {path}")
    header = layout.header
    if not layout.header_is_whole:
        header = (
            spark.read.options(**CSV_OPTIONS, sep=sep, multiLine=True).csv(path).columns
        )
    columns = [
        name.lstrip(BYTE_ORDER_MARK) or f"{UNNAMED_PREFIX}{i}"
        for i, name in enumerate(header)
    ]
    if len({name.lower() for name in columns}) < len(columns):
        raise LayoutError(f"The header of {path} repeats a name")

    # Only Spark's CSV reader can validate headers that span multiple lines.
    positional_columns = [f"cell_{index}" for index in range(len(header))]
    schema_columns = positional_columns if layout.header_is_whole else header
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*schema_columns, CORRUPT_RECORD_COLUMN)
        ]
    )
    multiline = multiline or not layout.lines_are_whole
    df = read_csv(spark, path, schema, sep, multiline, not layout.header_is_whole)

    # Spark marks both short and long records as corrupt, so count fields to tell them apart.
    corrupt_record = btrim(CORRUPT_RECORD_COLUMN, lit("\r\n"))
    has_extra_fields = isnotnull(positional_columns[-1]) | (
        _count_fields(corrupt_record, sep) > len(header)
    )
    df = df.toDF(*positional_columns, CORRUPT_RECORD_COLUMN).select(
        *positional_columns, corrupt_record.isNotNull() & has_extra_fields
    )
    return missing_to_null(df, positional_columns).toDF(*columns, HAS_EXTRA_FIELDS)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    multiline: bool = True,
    check_header: bool = True,
) -> DataFrame:
    """Read CSV with an explicit schema, validating each file's header against it by default."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, sep=sep, multiLine=multiline
    )
    validation_options = {"enforceSchema": not check_header, "columnPruning": False}
    return reader.options(
        **validation_options, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN
    ).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV files with a header row. `path` must not already exist."""
    df.write.options(**CSV_OPTIONS).csv(path)


def parse_header(file_text: Column) -> Column:
    """Parse unquoted column names from the first non-empty line; return null if there is none."""
    return split_fields(regexp_substr(file_text, lit(_RECORD_PATTERN)))


def extract_records(file_text: Column) -> Column:
    """Return the non-empty records after the header. Quoted line breaks do not end a record."""
    records = regexp_extract_all(file_text, lit(_RECORD_PATTERN), 0)
    return F.slice(records, 2, octet_length(file_text))


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split a CSV line into an array of unquoted fields."""
    raw_fields = regexp_extract_all(
        concat(lit(sep), line), _delimited_field_pattern(sep), 1
    )
    plain_fields = split(line, re.escape(sep))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def find_column_indexes(header: Column, columns: Iterable[str]) -> Column:
    """Return the zero-based index of each of `columns` in `header`, or -1 if it is missing."""
    return array(*(array_position(header, name) - 1 for name in columns)).cast(
        "array<int>"
    )


def explode_records(files_df: DataFrame, keep_columns: Iterable[str]) -> DataFrame:
    """Explode `file_text` into one row per record, with `keep_columns` and a `cells` array."""
    lines_df = files_df.select(
        *keep_columns, explode(extract_records(col("file_text"))).alias("line")
    )
    return lines_df.withColumn("cells", split_fields(col("line"))).drop("line")


def extract_fields(records_df: DataFrame, indexes: Mapping[str, Column]) -> DataFrame:
    """Add a column per index into `cells`. Missing values and out-of-range indexes yield null."""
    extracted_df = records_df.withColumns(
        {name: get("cells", index) for name, index in indexes.items()}
    )
    return missing_to_null(extracted_df, indexes)


def missing_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings and null tokens in `columns` with null."""
    null_literals = ", ".join(f"'{token}'" for token in ("", *NULL_TOKENS))
    cleaned_columns = {
        name: expr(f"IF(`{name}` IN ({null_literals}), NULL, `{name}`)")
        for name in columns
    }
    return df.withColumns(cleaned_columns)


def _inspect_lines(spark: SparkSession, path: str, sep: str) -> Row:
    """Find the header and check whether each line is one record, using a splittable text scan.

    A line is a complete record only if Spark parses it the same with and without `multiLine`.
    """
    escaped_sep = re.escape(sep)
    field_pattern = rf'(?:"(?:[^"\r]++|"")*+"|(?!")[^{escaped_sep}\r]*+)'
    record_pattern = rf'\A(?:(?![\x00-\x20]*+\z)(?:[^"\r]++(?!")|{field_pattern}(?:{escaped_sep}{field_pattern})*+))?\r?\z'
    line = col("value")
    is_header_candidate = (col("_metadata.file_block_start") == 0) & ~line.isin(
        "", "\r"
    )
    lines_df = spark.read.text(path, lineSep="\n").select(
        line,
        "_metadata.file_path",
        when(is_header_candidate, monotonically_increasing_id()).alias("place"),
    )
    # Including collect_set makes Spark use hash-based rather than sort-based aggregation.
    files_df = lines_df.groupBy("file_path").agg(
        min_by(line, "place").alias("value"),
        array_min(collect_set(line.rlike(record_pattern))).alias("is_whole"),
    )
    first_line = substring_index(line, "\r", 1)
    lowercase_header = split_fields(lower(first_line), sep)
    return files_df.agg(
        F.min(split_fields(first_line, sep)).alias("header"),
        (F.min(lowercase_header) != F.max(lowercase_header)).alias("headers_differ"),
        bool_and(line.rlike(record_pattern)).alias("header_is_whole"),
        bool_and("is_whole").alias("lines_are_whole"),
    ).first()


def _delimited_field_pattern(sep: str) -> Column:
    return lit(f",({_FIELD_PATTERN})".replace(",", re.escape(sep)))


def _count_fields(line: Column, sep: str) -> Column:
    return regexp_count(concat(lit(sep), line), _delimited_field_pattern(sep))


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)
