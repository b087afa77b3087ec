"""Reference DuckDB SQL for the cross-domain jobs, run against the landing tables."""

from collections.abc import Iterable

from starmart.plans.banking import sql as banking
from starmart.plans.indicators import sql as indicators
from starmart.plans.loans import sql as loans
from starmart.plans.sql import INTEGER_PATTERN, NULL_MARKERS, NUMBER_PATTERN, csv_lines

TABLE_QUERIES = {
    "dim_country": indicators.COUNTRY_DIMENSION,
    "dim_indicator": indicators.INDICATOR_DIMENSION,
    "dim_school": loans.SCHOOL_DIMENSION,
    "dim_banking_client": banking.CLIENT_DIMENSION,
    "fact_banking_campaign": banking.CAMPAIGN_FACT,
    "fact_student_loan": loans.LOAN_FACT,
    "fact_indicator_value": indicators.INDICATOR_FACT,
    "report_marketing_metrics": banking.MARKETING_METRICS,
}
_REQUIRED_COLUMNS = {
    "dim_country": ["country_code", "country_name"],
    "dim_indicator": ["indicator_code", "indicator_name"],
    "dim_school": ["ope_id", "school_name"],
    "dim_banking_client": ["age", "job", "marital"],
    "fact_banking_campaign": ["contact_date", "subscribed"],
    "fact_student_loan": ["ope_id", "academic_year", "quarter_n", *loans.MEASURES],
    "fact_indicator_value": ["country_code", "indicator_code", "year", "value"],
}
_MAX_LENGTHS = {
    "dim_country": {"country_code": 3, "country_name": 100},
    "dim_indicator": {"indicator_code": 50, "indicator_name": 255},
    "dim_school": {
        "ope_id": 10,
        "school_name": 255,
        "school_type": 50,
        "zip_code": 10,
        "state_code": 10,
    },
    "dim_banking_client": {"job": 50, "marital": 15, "education": 20},
    "fact_banking_campaign": {"contact": 20, "poutcome": 50},
    "fact_student_loan": {"ope_id": 10, "academic_year": 10},
    "report_marketing_metrics": {"job": 50, "marital": 15},
}
_UNIQUE_KEYS = {
    "dim_country": ["country_code"],
    "dim_indicator": ["indicator_code"],
    "dim_school": ["ope_id"],
    "dim_banking_client": ["age", "job", "marital", "education", '"default"'],
    "fact_student_loan": ["ope_id", "academic_year", "quarter_n"],
}


def _union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(statements)


def _key_text(table: str) -> str:
    return " || '|' || ".join(f"{column}::VARCHAR" for column in _UNIQUE_KEYS[table])


def _violation_predicates(table: str) -> list[str]:
    predicates = [f"{column} IS NULL" for column in _REQUIRED_COLUMNS.get(table, [])]
    predicates += [
        f"length({column}) > {max_length}"
        for column, max_length in _MAX_LENGTHS.get(table, {}).items()
    ]
    return predicates


def _flag_invalid_rows(table: str) -> str:
    predicates = _violation_predicates(table)
    if table in _UNIQUE_KEYS:
        key = ", ".join(_UNIQUE_KEYS[table])
        predicates.append(f"count({_key_text(table)}) OVER (PARTITION BY {key}) > 1")
    return f"SELECT *, ({' OR '.join(predicates)}) IS TRUE AS faulty FROM ({TABLE_QUERIES[table]})"


NULL_COUNTS = _union_all(
    f"""SELECT '{table}' AS table_name, unnest({columns}) AS column_name, count(*) AS checked_rows,
               count(*) - unnest([{", ".join(f"count({name})" for name in columns)}]) AS bad_rows
        FROM ({TABLE_QUERIES[table]})"""
    for table, columns in _REQUIRED_COLUMNS.items()
)

LENGTH_COUNTS = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {max_length} AS max_allowed,
               max(length({column}))::INT AS longest,
               count(*) FILTER (length({column}) > {max_length}) AS bad_rows
        FROM ({TABLE_QUERIES[table]})"""
    for table, max_lengths in _MAX_LENGTHS.items()
    for column, max_length in max_lengths.items()
)

DUPLICATE_KEYS = _union_all(
    f"""SELECT '{table}' AS table_name, {_key_text(table)} AS key_text, count(*) AS row_count
        FROM ({TABLE_QUERIES[table]}) GROUP BY {", ".join(key)}
        HAVING count(*) > 1 AND key_text IS NOT NULL"""
    for table, key in _UNIQUE_KEYS.items()
)

CAST_FAILURES = _union_all(
    [
        *(
            f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
                       (SELECT count({source_column}) FROM bank_contacts) - count("{column}") AS bad_values
                FROM ({banking.CLEAN_CONTACTS})"""
            for table, column, source_column in [
                ("dim_banking_client", "age", "age"),
                ("dim_banking_client", "default", "credit_default"),
                *(
                    ("fact_banking_campaign", name, name)
                    for name in ("balance", "duration", "campaign", "previous", "pdays")
                ),
            ]
        ),
        *(
            f"""SELECT 'fact_student_loan', '{measure}', count(*) FROM ({loans.SCHOOL_QUARTERS})
                WHERE {measure} IS NULL AND list_contains(metrics, '{metric}')"""
            for measure, (_, metric, _) in loans.MEASURES.items()
        ),
        f"""SELECT 'fact_indicator_value', 'year', count(*) FROM ({indicators.YEAR_ENTRIES})
            WHERE country_code || indicator_code || year_text IS NOT NULL
              AND value IS NOT NULL AND year IS NULL""",
    ]
)

QUARANTINE_COUNTS = _union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS built_rows,
               count(*) FILTER (NOT faulty) AS loaded_rows,
               count(*) FILTER (faulty) AS quarantined_rows
        FROM ({_flag_invalid_rows(table)})""" for table in TABLE_QUERIES
)

ORPHANED_KEYS = _union_all(
    f"""SELECT '{fact}' AS table_name, '{column}' AS column_name, {column} AS missing_key,
               count(*) AS fact_rows
        FROM ({_flag_invalid_rows(fact)})
        WHERE NOT faulty
          AND ({join_key}) NOT IN (SELECT {column} FROM ({_flag_invalid_rows(dimension)}) WHERE NOT faulty)
        GROUP BY {column}"""
    for fact, column, join_key, dimension in [
        ("fact_student_loan", "ope_id", "ope_id", "dim_school"),
        ("fact_indicator_value", "country_code", indicators.PADDED_CODE, "dim_country"),
        ("fact_indicator_value", "indicator_code", "indicator_code", "dim_indicator"),
    ]
)

EXACT_KEY_COUNTS = f"""
WITH observed AS ({indicators.OBSERVATIONS}),
keyed(key_kind, drop_date, parts) AS (
    SELECT 'client_profile', drop_date, [age, job, marital, education, credit_default]
    FROM bank_contacts
    UNION ALL SELECT 'school', drop_date, [ope_id] FROM loan_sheets WHERE ope_id IS NOT NULL
    UNION ALL SELECT 'series', drop_date, [country_code, indicator_code] FROM observed
    UNION ALL
    SELECT 'observation', drop_date, [country_code, indicator_code, year::VARCHAR] FROM observed)
SELECT key_kind, coalesce(drop_date::VARCHAR, 'all') AS scope, count(*) AS row_count,
       count(DISTINCT parts) AS distinct_keys
FROM keyed GROUP BY key_kind, ROLLUP (drop_date)
"""

FILE_MANIFEST = f"""
WITH files AS (
    SELECT 'bank' AS source, file_id, file_name,
           CASE WHEN header IS NOT NULL THEN len(records) END AS record_count,
           list_has_all(list_transform(header, lambda name: lower(name)), {banking.HEADERS})
               AS whole
    FROM ({csv_lines("bank_files")})
    UNION ALL
    SELECT 'loan', file_id, file_name, CASE WHEN header IS NOT NULL THEN len(records) END,
           list_has_all(header, {list(loans.SCHOOL_HEADERS)})
    FROM ({csv_lines("loan_files")})
    UNION ALL
    SELECT 'indicator', file_id, file_name,
           CASE WHEN NOT json_valid(file_text) THEN NULL
                WHEN json_type(file_text) = 'ARRAY' THEN json_array_length(file_text)::BIGINT END,
           true
    FROM indicator_files)
SELECT source, file_id, file_name,
       CASE WHEN record_count IS NULL THEN 'malformed' WHEN NOT whole THEN 'missing_columns'
            WHEN record_count = 0 THEN 'empty' ELSE 'ok' END AS status,
       record_count
FROM files
"""

INFERRED_TYPES = f"""
WITH lines AS (
    SELECT 'bank' AS source, file_id, unnest(records) AS cells,
           list_transform(header, lambda name: replace(lower(name), '.', '_')) AS names
    FROM ({csv_lines("bank_files")})
    UNION ALL SELECT 'loan', file_id, unnest(records), header FROM ({csv_lines("loan_files")})),
cells AS (
    SELECT source, file_id, column_name, CASE WHEN raw NOT IN {NULL_MARKERS} THEN raw END AS cell
    FROM (SELECT source, file_id, unnest(names) AS column_name, unnest(cells) AS raw FROM lines)
    WHERE column_name IS NOT NULL),
guesses AS (
    SELECT source, column_name,
           CASE WHEN count(cell) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(cell, {INTEGER_PATTERN})) THEN 'integer'
                WHEN bool_and(regexp_full_match(cell, {NUMBER_PATTERN})) THEN 'decimal'
                ELSE 'text' END AS guess,
           count(*) FILTER (regexp_matches(cell, '^ *[+-]?0[0-9]')) AS padded
    FROM cells GROUP BY source, file_id, column_name)
SELECT source, column_name, count(*) AS file_count,
       count(*) FILTER (guess = 'empty') AS empty_files,
       count(*) FILTER (guess = 'integer') AS integer_files,
       count(*) FILTER (guess = 'decimal') AS decimal_files,
       count(*) FILTER (guess = 'text') AS text_files,
       coalesce(sum(padded) FILTER (guess <> 'text'), 0)::BIGINT AS zeros_lost
FROM guesses GROUP BY source, column_name
"""


def _selected_attributes_sql(table: str, source_query: str) -> str:
    (key,) = _UNIQUE_KEYS[table]
    attributes = [column for column in _MAX_LENGTHS[table] if column != key]
    json_fields = ", ".join(f"'{name}', {name}" for name in attributes)
    return f"""
    SELECT '{table}' AS table_name, {key} AS key_text,
           json_merge_patch('{{}}', json_object({json_fields}))::VARCHAR AS chosen,
           count(*) OVER same_key AS descriptions, mentions AS chosen_mentions,
           (sum(mentions) OVER same_key)::BIGINT AS all_mentions
    FROM (SELECT {key}, {", ".join(attributes)}, count(*) AS mentions, max(row_id) AS last_row
          FROM ({source_query}) GROUP BY ALL)
    WINDOW same_key AS (PARTITION BY {key})
    QUALIFY descriptions > 1 AND row_number() OVER (
        PARTITION BY {key}
        ORDER BY ({" OR ".join(_violation_predicates(table))}) IS TRUE, mentions DESC, last_row DESC,
                 {", ".join(f"{name} DESC NULLS LAST" for name in attributes)}) = 1
    """


_OBSERVED_SERIES = f"""
SELECT DISTINCT row_id, series_no, {indicators.PADDED_CODE} AS country_code, country_name,
       indicator_code, indicator_name
FROM ({indicators.OBSERVATIONS})
"""

SELECTED_ATTRIBUTES = _union_all(
    [
        _selected_attributes_sql("dim_country", _OBSERVED_SERIES),
        _selected_attributes_sql("dim_indicator", _OBSERVED_SERIES),
        _selected_attributes_sql("dim_school", loans.ROWS_WITH_MEASURES),
    ]
)
