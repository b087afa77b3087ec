"""DuckDB SQL fragments shared by the reference queries of each subject area.

The reference queries define a job's expected output without sharing any code with it. The tests
compare the two results.
"""

INTEGER_PATTERN = "' *[+-]?[0-9]+ *'"
NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"

# CSV values that are treated as null.
NULL_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""


def number(expr: str, sql_type: str) -> str:
    """Return SQL that casts `expr` to `sql_type` if it is an in-range decimal literal, else null."""
    return f"CASE WHEN regexp_full_match({expr}, {NUMBER_PATTERN}) THEN try_cast({expr} AS {sql_type}) END"


def to_scaled_integer(expr: str) -> str:
    """Return SQL that converts a decimal literal to an unbounded integer in units of 1e-60."""
    exponent = f"coalesce(try_cast(regexp_extract({expr}, '[eE](.*)', 1) AS INT), 0)"
    zero_count = rf"60 + {exponent} - length(regexp_extract({expr}, '\.([0-9]*)', 1))"
    digits = f"regexp_replace({expr}, '[eE].*|[^0-9-]', '', 'g') || repeat('0', {zero_count})"
    return f"CASE WHEN regexp_full_match({expr}, {NUMBER_PATTERN}) THEN ({digits})::BIGNUM END"


def from_scaled_integer(total: str, sql_type: str) -> str:
    """Return SQL that rounds a sum of `to_scaled_integer` values to `sql_type`, null on overflow."""
    padded = f"regexp_replace(({total})::VARCHAR, '([0-9])', repeat('0', 60) || '\\1')"
    truncated = f"regexp_replace({padded}, '([0-9]{{6}})[0-9]{{54}}$', '.\\1')"
    return f"try_cast(try_cast({truncated} AS DECIMAL(38, 6)) AS {sql_type})"


def csv_lines(table: str) -> str:
    """Return SQL that parses each file in `table` into `header` and `records` of unquoted cells."""
    return rf"""
    SELECT * EXCLUDE (file_text, lines), lines[1] AS header, lines[2:] AS records
    FROM (
        SELECT *, list_transform(
            list_filter(
                regexp_extract_all(
                    regexp_replace(file_text, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\n])+\n?'),
                lambda line: line <> chr(13) || chr(10)),
            lambda line: list_transform(
                regexp_extract_all(
                    ',' || regexp_replace(line, '\r?\n$', ''), ',((?:"[^"]*"|[^",])*)', 1),
                lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"')
                                  ELSE cell END)) AS lines
        FROM {table})
    """


def csv_cell(name: str) -> str:
    """Return SQL that looks up column `name` in `cells` by `header` position, null if missing."""
    cell = f"cells[list_position(header, '{name}')]"
    return f"CASE WHEN {cell} NOT IN {NULL_MARKERS} THEN {cell} END"
