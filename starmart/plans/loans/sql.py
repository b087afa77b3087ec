"""DuckDB reference SQL for the expected output of the loan jobs, over the landing tables."""

from starmart.plans.sql import (
    NUMBER_PATTERN,
    csv_cell,
    csv_lines,
    number,
    to_scaled_integer,
    from_scaled_integer,
)

SCHOOL_HEADERS = ("OPE ID", "School", "State", "Zip Code", "School Type")
_SCHOOL_ATTRIBUTES = "school_name, school_type, zip_code, state_code"
_SCHOOL = f"ope_id, {_SCHOOL_ATTRIBUTES}"
_IS_SCHOOL_COMPLETE = f"({_SCHOOL.replace(',', ' ||')}) IS NOT NULL"

# Maps each measure to its SQL type, landing table column prefix and source file header name.
MEASURES = {
    "recipients_n": ("BIGINT", "recipients", "Recipients"),
    "loans_originated_n": ("BIGINT", "loans_originated", "Loans Originated"),
    "loan_amount_usd": ("DECIMAL(18, 2)", "loan_amount_usd", "Loan Amount (USD)"),
    "disbursement_amount_usd": (
        "DECIMAL(18, 2)",
        "disbursement_amount_usd",
        "Disbursement Amount (USD)",
    ),
}
_MEASURES = ", ".join(MEASURES)
MEASURE_SUMS = ", ".join(
    from_scaled_integer(f"sum(units) FILTER (metric IN {tuple(names)})", sql_type)
    + f" AS {measure}"
    for measure, (sql_type, *names) in MEASURES.items()
)

_CELLS = f"""
SELECT *, header[:-4] AS metric, header[-1]::INT AS quarter_n, {_IS_SCHOOL_COMPLETE} AS described,
       regexp_replace(cell, '[$,]', '', 'g') AS bare,
       regexp_full_match(bare, {NUMBER_PATTERN}) AS is_number,
       {to_scaled_integer("bare")} AS units
FROM loan_sheets UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('_q[1-4]$')))
"""
MEASURE_CELLS = f"SELECT * FROM ({_CELLS}) WHERE described AND is_number AND metric <> 'disbursements'"
ROWS_WITH_MEASURES = (
    f"SELECT DISTINCT row_id, drop_date, written_at, {_SCHOOL} FROM ({MEASURE_CELLS})"
)

SCHOOL_QUARTERS = f"""
SELECT {_SCHOOL}, quarter_n, {MEASURE_SUMS}, list(DISTINCT metric) AS metrics
FROM ({MEASURE_CELLS}) GROUP BY {_SCHOOL}, quarter_n
"""

LOAN_FACT = f"""
SELECT row_number() OVER (
           ORDER BY ope_id, quarter_n, {_MEASURES.replace(",", " NULLS FIRST,")} NULLS FIRST
       ) AS loan_agg_skey,
       ope_id, '2009-2010' AS academic_year, quarter_n, {_MEASURES}
FROM ({SCHOOL_QUARTERS})
"""

SCHOOL_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY {_SCHOOL}) AS school_skey, *
FROM (SELECT DISTINCT {_SCHOOL} FROM ({MEASURE_CELLS}))
"""

CURRENT_SCHOOLS = f"""
SELECT ope_id, row_number() OVER (ORDER BY first_drop, ope_id) AS school_skey, {_SCHOOL_ATTRIBUTES},
       first_drop, row_id AS source_row_id
FROM (SELECT *, min(drop_date) OVER (PARTITION BY ope_id) AS first_drop
      FROM ({ROWS_WITH_MEASURES})
      QUALIFY row_number() OVER (
          PARTITION BY ope_id ORDER BY written_at DESC NULLS LAST, row_id DESC) = 1)
"""

SCHOOL_HISTORY = f"""
WITH moments AS (
    SELECT * FROM ({ROWS_WITH_MEASURES}) WHERE written_at IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY ope_id, written_at)),
starts AS (
    SELECT * FROM moments
    QUALIFY [{_SCHOOL_ATTRIBUTES}] IS DISTINCT FROM
        lag([{_SCHOOL_ATTRIBUTES}]) OVER (PARTITION BY ope_id ORDER BY written_at))
SELECT ope_id, (row_number() OVER in_time)::INT AS version_no, {_SCHOOL_ATTRIBUTES},
       written_at AS valid_from, lead(written_at) OVER in_time AS valid_to,
       valid_to IS NULL AS is_current
FROM starts WINDOW in_time AS (PARTITION BY ope_id ORDER BY written_at)
"""

RESTATED_LOAN_FACT = f"""
WITH built AS (
    SELECT drop_date, ope_id, quarter_n, {MEASURE_SUMS} FROM ({MEASURE_CELLS})
    GROUP BY drop_date, {_SCHOOL}, quarter_n
    QUALIFY count(*) OVER (PARTITION BY drop_date, ope_id, quarter_n) = 1),
changes AS (
    SELECT * FROM built WHERE {_MEASURES.replace(",", " IS NOT NULL AND")} IS NOT NULL
    QUALIFY ({_MEASURES}) IS DISTINCT FROM
        lag(({_MEASURES})) OVER (PARTITION BY ope_id, quarter_n ORDER BY drop_date))
SELECT ope_id, '2009-2010' AS academic_year, quarter_n, {_MEASURES},
       min(drop_date) OVER same_key AS first_drop, drop_date AS changed_drop,
       (count(*) OVER same_key - 1)::INT AS restatements
FROM changes WINDOW same_key AS (PARTITION BY ope_id, quarter_n)
QUALIFY drop_date = max(drop_date) OVER same_key
"""

_ARCHIVED = rf"""
SELECT file_id, academic_year, ope_id,
       regexp_replace(regexp_replace(name, ' Q[0-9]+', '', 'g'), '^\s+|\s+$', '', 'g') AS metric,
       try_cast(regexp_extract(name, 'Q([0-9]+)', 1) AS INT) AS quarter_n,
       regexp_replace(cell, '[$,]', '', 'g') AS bare,
       {number("bare", "DECIMAL(38, 10)")} AS amount, {to_scaled_integer("bare")} AS units, described
FROM (SELECT file_id, academic_year, {csv_cell("OPE ID")} AS ope_id,
             ({" || ".join(map(csv_cell, SCHOOL_HEADERS))}) IS NOT NULL AS described,
             unnest(header) AS name, unnest(cells) AS cell
      FROM (SELECT * EXCLUDE (records), unnest(records) AS cells FROM ({csv_lines("loan_files")})))
WHERE name NOT IN {SCHOOL_HEADERS} AND name NOT LIKE 'Disbursements Q%' AND amount IS NOT NULL
"""

ARCHIVED_CELLS = f"SELECT * EXCLUDE (bare, units, described) FROM ({_ARCHIVED})"

ARCHIVED_LOAN_FACT = f"""
WITH cells AS ({_ARCHIVED})
SELECT academic_year, ope_id, quarter_n, {MEASURE_SUMS}
FROM cells
WHERE described AND metric IN {tuple(header for _, _, header in MEASURES.values())}
  AND file_id NOT IN (SELECT file_id FROM cells WHERE quarter_n IS NULL)
GROUP BY academic_year, ope_id, quarter_n
"""

_WIDE_CELLS = ", ".join(
    f"try_cast(sum({measure}) FILTER (quarter_n = {quarter}) AS {sql_type}) AS {prefix}_q{quarter}"
    for quarter in (1, 2, 3, 4)
    for measure, (sql_type, prefix, _) in MEASURES.items()
)

WIDE_SHEET = f"SELECT ope_id, {_WIDE_CELLS} FROM ({SCHOOL_QUARTERS}) GROUP BY ope_id"

CELL_RECONCILIATION = f"""
SELECT drop_date, metric, quarter_n,
       CASE WHEN metric = 'disbursements' THEN 'excluded' WHEN cell IS NULL THEN 'blank'
            WHEN NOT is_number THEN 'not_numeric' WHEN NOT described THEN 'no_school'
            ELSE 'kept' END AS outcome,
       count(*) AS cell_count,
       {from_scaled_integer("sum(units)", "DECIMAL(30, 2)")} AS total
FROM ({_CELLS}) GROUP BY drop_date, metric, quarter_n, outcome
"""

STATE_ROLLUP = f"""
SELECT (3 - bit_count(grouping(state_code, school_type, quarter_n)))::INT AS depth,
       state_code, school_type, quarter_n, count(DISTINCT ope_id) AS school_count,
       sum(q.loan_amount_usd)::DECIMAL(28, 2) AS loan_amount_usd,
       sum(q.disbursement_amount_usd)::DECIMAL(28, 2) AS disbursement_amount_usd,
       sum(q.disbursement_amount_usd)::DOUBLE / nullif(sum(q.loan_amount_usd), 0) AS payout_ratio
FROM ({SCHOOL_QUARTERS}) q GROUP BY ROLLUP (state_code, school_type, quarter_n) HAVING count(*) > 0
"""

TOP_SCHOOLS = f"""
SELECT state_code,
       (row_number() OVER (PARTITION BY state_code ORDER BY volume DESC, ope_id))::INT
           AS state_rank,
       ope_id, school_name, volume::DECIMAL(28, 2) AS loan_amount_usd,
       volume::DOUBLE / nullif(sum(volume) OVER (PARTITION BY state_code), 0) AS state_share
FROM (SELECT state_code, ope_id, min(school_name) AS school_name, sum(loan_amount_usd) AS volume
      FROM ({SCHOOL_QUARTERS}) WHERE loan_amount_usd IS NOT NULL GROUP BY state_code, ope_id)
QUALIFY state_rank <= 10
"""

QUARTER_PROGRESS = f"""
WITH totals AS (
    SELECT ope_id, quarter_n, sum(loan_amount_usd) AS granted, sum(disbursement_amount_usd) AS paid
    FROM ({SCHOOL_QUARTERS}) GROUP BY ALL)
SELECT t.ope_id, t.quarter_n, t.granted::DECIMAL(28, 2) AS loan_amount_usd,
       (t.granted - p.granted)::DOUBLE / nullif(p.granted, 0) AS growth,
       (sum(coalesce(t.granted, 0)) OVER so_far)::DECIMAL(28, 2) AS granted_to_date,
       (sum(coalesce(t.paid, 0)) OVER so_far)::DECIMAL(28, 2) AS paid_to_date,
       (granted_to_date - paid_to_date)::DECIMAL(28, 2) AS undisbursed
FROM totals t LEFT JOIN totals p ON p.ope_id = t.ope_id AND p.quarter_n = t.quarter_n - 1
WINDOW so_far AS (PARTITION BY t.ope_id ORDER BY t.quarter_n)
"""

IDENTITY_GROUPS = """
WITH RECURSIVE sightings AS (
    SELECT DISTINCT ope_id, zip_code,
           translate(trim(school_name, ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM loan_sheets WHERE ope_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.ope_id AS one, b.ope_id AS other
    FROM sightings a JOIN sightings b USING (name, zip_code)
    WHERE name <> '' AND trim(zip_code, ' ') <> ''),
reach(ope_id, reached) AS (
    SELECT ope_id, ope_id FROM sightings
    UNION SELECT ope_id, other FROM reach JOIN links ON one = reached)
SELECT ope_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ope_id
"""

YEARLY_TREND = f"""
SELECT *, lag(academic_year) OVER in_time AS previous_year,
       (loan_amount_usd - lag(loan_amount_usd) OVER in_time)::DOUBLE
           / nullif(lag(loan_amount_usd) OVER in_time, 0) AS growth
FROM (SELECT ope_id, academic_year, count(DISTINCT quarter_n) AS quarter_count,
             sum(COLUMNS('_amount_usd$'))::DECIMAL(28, 2)
      FROM (FROM ({RESTATED_LOAN_FACT}) UNION ALL BY NAME FROM ({ARCHIVED_LOAN_FACT}))
      GROUP BY ope_id, academic_year)
WINDOW in_time AS (PARTITION BY ope_id ORDER BY academic_year)
"""

INSTITUTION_TOTALS = f"""
SELECT *, disbursement_amount_usd::DOUBLE / nullif(loan_amount_usd, 0) AS payout_ratio
FROM (SELECT group_id, group_size, count(DISTINCT ope_id) AS reporting_ids,
             sum(COLUMNS('_amount_usd$'))
      FROM ({LOAN_FACT}) JOIN ({IDENTITY_GROUPS}) USING (ope_id) GROUP BY group_id, group_size)
"""
