"""DuckDB reference queries for the banking jobs, run against the landing tables."""

from starmart.plans.sql import INTEGER_PATTERN, csv_cell, csv_lines, number

_FIELDS = """age, job, marital, education, credit_default, balance, housing, loan, contact,
    contact_day, contact_month, duration, campaign, pdays, previous, poutcome, y"""
HEADERS = (
    """age job marital education default balance housing loan contact day month duration
    campaign pdays previous poutcome y""".split()
)
_PROFILE = 'age, job, marital, education, "default"'
_PROFILE_ORDER = (
    'age NULLS FIRST, job, marital NULLS FIRST, education, "default" NULLS FIRST'
)
_PROFILE_JOIN_CONDITION = " AND ".join(
    f"c.{name} IS NOT DISTINCT FROM d.{name}" for name in _PROFILE.split(", ")
)
LOADED_COLUMNS = "contact_date, balance, contact, duration, campaign, poutcome, previous, pdays, subscribed"
CONVERSION_AGGREGATES = """count(*) AS total_contacts, count(*) FILTER (subscribed) AS total_subscribed,
    round(avg(subscribed::INT), 10) AS conversion_rate"""


def _parse_integer(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, {INTEGER_PATTERN}) THEN try_cast({column} AS INT) END"


def _fill_unknown(column: str) -> str:
    return f"coalesce(nullif({column}, 'unknown'), 'unknown_group')"


_CLEANED_COLUMNS = f"""
    {_parse_integer("age")} AS age,
    {_fill_unknown("job")} AS job,
    marital,
    {_fill_unknown("education")} AS education,
    CASE WHEN lower(trim(credit_default, ' ')) IN ('yes', 'y', 'true', 't', '1') THEN true
         WHEN lower(trim(credit_default, ' ')) IN ('no', 'n', 'false', 'f', '0') THEN false
    END AS "default",
    coalesce(
        CASE WHEN regexp_full_match(contact_day, '[0-9][0-9]?')
              AND regexp_full_match(contact_month, '[A-Za-z]{{3}}')
             THEN try_strptime('1900 ' || contact_month || ' ' || contact_day, '%Y %b %d')::DATE
        END,
        DATE '2024-01-01') AS contact_date,
    {number("balance", "DECIMAL(18, 2)")} AS balance,
    {_fill_unknown("contact")} AS contact,
    {_parse_integer("duration")} AS duration,
    {_parse_integer("campaign")} AS campaign,
    {_fill_unknown("poutcome")} AS poutcome,
    {_parse_integer("previous")} AS previous,
    {_parse_integer("pdays")} AS pdays,
    CASE y WHEN 'yes' THEN true WHEN 'no' THEN false END AS subscribed
"""
WITH_CLEAN = f"WITH clean AS (SELECT row_id, drop_date, written_at, {_CLEANED_COLUMNS} FROM bank_contacts)"

CLEAN_CONTACTS = f"SELECT row_id, {_CLEANED_COLUMNS} FROM bank_contacts"

MARKETING_METRICS = f"""{WITH_CLEAN}
SELECT job, marital, {CONVERSION_AGGREGATES} FROM clean WHERE marital IS NOT NULL GROUP BY job, marital
"""

BEST_SEGMENT = f"""
SELECT * FROM ({MARKETING_METRICS}) ORDER BY conversion_rate DESC NULLS LAST, job, marital LIMIT 1
"""

CLIENT_DIMENSION = f"""{WITH_CLEAN}
SELECT row_number() OVER (ORDER BY {_PROFILE_ORDER}) AS client_skey, *
FROM (SELECT DISTINCT {_PROFILE} FROM clean)
"""

CAMPAIGN_FACT = f"""{WITH_CLEAN}
SELECT row_number() OVER (
           ORDER BY {LOADED_COLUMNS.replace(",", " NULLS FIRST,")} NULLS FIRST) AS campaign_skey,
       NULL::BIGINT AS client_skey, contact_date, NULL::INT AS duration_seconds,
       NULL::SMALLINT AS campaign_contacts, NULL::INT AS pdays_since_last_contact,
       NULL::SMALLINT AS previous_contacts, NULL::BOOLEAN AS target_subscribed,
       NULL::VARCHAR AS contact_method, NULL::VARCHAR AS poutcome_result,
       balance, contact, duration, campaign, poutcome, previous, pdays, subscribed
FROM clean
"""

LINKED_CONTACTS = f"""{WITH_CLEAN}
SELECT row_id, client_skey, contact_date, duration AS duration_seconds,
       try_cast(campaign AS SMALLINT) AS campaign_contacts, pdays AS pdays_since_last_contact,
       try_cast(previous AS SMALLINT) AS previous_contacts, subscribed AS target_subscribed,
       contact AS contact_method, poutcome AS poutcome_result
FROM clean c JOIN ({CLIENT_DIMENSION}) d ON {_PROFILE_JOIN_CONDITION}
"""

APPENDED_CONTACTS = f"""{WITH_CLEAN},
clients AS (
    SELECT {_PROFILE}, row_number() OVER (ORDER BY min(drop_date), {_PROFILE_ORDER}) AS client_skey
    FROM clean GROUP BY {_PROFILE})
SELECT row_id, drop_date, row_number() OVER (ORDER BY drop_date, row_id) AS campaign_skey,
       client_skey, contact_date, subscribed
FROM clean c JOIN clients d ON {_PROFILE_JOIN_CONDITION}
"""

CLIENT_FEATURES = f"""{WITH_CLEAN},
words(word, flag) AS (
    SELECT unnest(['yes', 'y', 'true', 't', '1']), 1
    UNION ALL SELECT unnest(['no', 'n', 'false', 'f', '0']), 0),
debts AS (
    SELECT row_id, h.flag AS home, p.flag AS personal
    FROM bank_contacts
    LEFT JOIN words h ON h.word = lower(trim(housing, ' '))
    LEFT JOIN words p ON p.word = lower(trim(loan, ' ')))
SELECT row_number() OVER (ORDER BY {_PROFILE_ORDER}) AS client_skey, {_PROFILE}, {CONVERSION_AGGREGATES},
       (count(*) FILTER (subscribed) + 20 * (SELECT avg(subscribed::INT) FROM clean))
           / (count(subscribed) + 20) AS smoothed_rate,
       avg(balance) AS mean_balance, min(balance) AS min_balance, max(balance) AS max_balance,
       avg((balance < 0)::INT) AS overdrawn_share, avg(home) AS home_loan_share,
       avg(personal) AS personal_loan_share, avg(duration) AS mean_duration,
       avg(campaign) AS mean_attempts,
       avg((contact = 'unknown_group')::INT) AS unknown_channel_share,
       avg((previous > 0)::INT) AS contacted_before_share,
       avg((poutcome = 'success')::INT) AS previous_success_share,
       avg(pdays) FILTER (pdays >= 0) AS mean_days_since_campaign,
       min(drop_date) AS first_drop, max(drop_date) AS last_drop
FROM clean JOIN debts USING (row_id) GROUP BY {_PROFILE}
"""

_ARCHIVED = f"""
SELECT file_id, header, {", ".join(f'{csv_cell(name)} AS "{name}"' for name in HEADERS)}
FROM (SELECT file_id, list_transform(header, lambda name: lower(name)) AS header,
             unnest(records) AS cells
      FROM ({csv_lines("bank_files")}))
"""

ARCHIVED_CONTACTS = f"SELECT * EXCLUDE (header) FROM ({_ARCHIVED})"

ARCHIVED_CAMPAIGN_FACT = f"""
SELECT file_id, contact_date, balance,
       CASE WHEN list_contains(header, 'contact') THEN contact END AS contact, duration, campaign,
       CASE WHEN list_contains(header, 'poutcome') THEN poutcome END AS poutcome, previous, pdays,
       CASE WHEN list_contains(header, 'y') THEN subscribed ELSE false END AS subscribed
FROM (SELECT file_id, header, {_CLEANED_COLUMNS}
      FROM (SELECT *, "default" AS credit_default, day AS contact_day, month AS contact_month
            FROM ({_ARCHIVED})))
"""

HEADER_INVENTORY = f"""
SELECT raw_name, replace(lower(raw_name), '.', '_') AS clean_name,
       replace(replace(raw_name, '"', ''), '.', '_') AS sink_name,
       CASE WHEN clean_name IN ('housing', 'loan') THEN 'dropped'
            WHEN clean_name IN ('day', 'month') THEN 'date_part'
            WHEN clean_name = 'y' THEN 'renamed'
            WHEN clean_name IN {tuple(HEADERS)} THEN 'loaded' ELSE 'extra' END AS fate,
       count(DISTINCT file_id) AS file_count, min(file_id) AS first_file_id
FROM (SELECT file_id, unnest(header) AS raw_name FROM ({csv_lines("bank_files")}))
WHERE raw_name <> '' GROUP BY raw_name
"""

REJECTED_FIELDS = f"""{WITH_CLEAN},
fields AS (
    SELECT row_id, r.drop_date, unnest([
        {{field_name: 'age', raw_value: r.age, required: true, lost: c.age IS NULL, width: NULL}},
        ('marital', r.marital, true, false, 15),
        ('y', r.y, true, c.subscribed IS NULL, NULL),
        ('credit_default', r.credit_default, false, c."default" IS NULL, NULL),
        ('balance', r.balance, false, c.balance IS NULL, NULL),
        ('duration', r.duration, false, c.duration IS NULL, NULL),
        ('campaign', r.campaign, false, c.campaign IS NULL, NULL),
        ('pdays', r.pdays, false, c.pdays IS NULL, NULL),
        ('previous', r.previous, false, c.previous IS NULL, NULL),
        ('job', r.job, false, false, 50),
        ('poutcome', r.poutcome, false, false, 50),
        ('education', r.education, false, false, 20),
        ('contact', r.contact, false, false, 20)], recursive := true)
    FROM bank_contacts r JOIN clean c USING (row_id))
SELECT row_id, field_name, drop_date,
       CASE WHEN raw_value IS NULL AND required THEN 'missing'
            WHEN raw_value IS NOT NULL AND lost THEN 'unreadable'
            WHEN length(raw_value) > width THEN 'too_long' END AS reason,
       raw_value
FROM fields WHERE reason IS NOT NULL
"""

CLEANING_AUDIT = f"""{WITH_CLEAN},
copies AS (
    SELECT *, row_number() OVER (PARTITION BY written_at, {_FIELDS} ORDER BY row_id) AS copy_no
    FROM bank_contacts)
SELECT r.drop_date, count(*) AS total_rows,
       count(*) - count(nullif(r.job, 'unknown')) AS job_filled,
       count(*) - count(nullif(r.education, 'unknown')) AS education_filled,
       count(*) - count(nullif(r.contact, 'unknown')) AS contact_filled,
       count(*) - count(nullif(r.poutcome, 'unknown')) AS poutcome_filled,
       count(*) FILTER (contact_date = DATE '2024-01-01') AS fallback_dates,
       count(*) - count(subscribed) AS null_outcomes,
       count(*) - count(r.marital) AS unreported,
       count(*) FILTER (copy_no > 1) AS repeated_rows
FROM copies r JOIN clean USING (row_id) GROUP BY r.drop_date
"""

_CELLS = f"SELECT * FROM bank_contacts UNPIVOT INCLUDE NULLS (cell FOR field_name IN ({_FIELDS}))"

COLUMN_PROFILE = f"""
WITH counts AS (SELECT field_name, cell, count(*) AS n FROM ({_CELLS}) GROUP BY ALL)
SELECT field_name,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (cell = 'unknown'), 0)::BIGINT AS unknown_count,
       count(cell) AS distinct_count,
       min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM (SELECT unnest({_FIELDS.replace(",", "").split()}) AS field_name)
LEFT JOIN counts USING (field_name) GROUP BY field_name
"""

DROP_DRIFT = f"""
WITH drops AS (
    SELECT drop_date, lag(drop_date) OVER (ORDER BY drop_date) AS previous_drop
    FROM bank_contacts GROUP BY drop_date),
shares AS (
    SELECT drop_date, field_name, cell,
           count(*) / sum(count(*)) OVER (PARTITION BY drop_date, field_name) AS share
    FROM ({_CELLS})
    WHERE field_name IN ('job', 'marital', 'education', 'contact', 'poutcome', 'y')
    GROUP BY drop_date, field_name, cell),
sides AS (
    SELECT d.drop_date, field_name, previous_drop, cell,
           coalesce(sum(share) FILTER (s.drop_date = d.drop_date), 0) AS later,
           coalesce(sum(share) FILTER (s.drop_date = previous_drop), 0) AS earlier
    FROM drops d JOIN shares s ON s.drop_date IN (d.drop_date, previous_drop)
    WHERE previous_drop IS NOT NULL GROUP BY ALL)
SELECT drop_date, field_name, previous_drop, sum(abs(later - earlier)) / 2 AS distance,
       count(*) FILTER (earlier = 0) AS new_values, count(*) FILTER (later = 0) AS lost_values
FROM sides GROUP BY ALL
"""

CONVERSION_CUBE = f"""{WITH_CLEAN}
SELECT grouping(job, marital, education, contact)::INT AS rolled_up,
       job, marital, education, contact, {CONVERSION_AGGREGATES}
FROM clean WHERE marital IS NOT NULL
GROUP BY CUBE (job, marital, education, contact) HAVING count(*) > 0
"""

CONVERSION_BY_MONTH_AND_CHANNEL = f"""{WITH_CLEAN}
SELECT month_n, contact, {CONVERSION_AGGREGATES},
       count(*) / sum(count(*)) OVER (PARTITION BY month_n) AS share_of_month,
       median(duration::DOUBLE) AS median_duration
FROM (SELECT *, if(year(contact_date) = 1900, month(contact_date), 0)::INT AS month_n FROM clean)
GROUP BY month_n, contact
"""

CONVERSION_BY_ATTEMPT = f"""{WITH_CLEAN}
SELECT *,
       sum(total_contacts) OVER up_to / sum(total_contacts) OVER whole AS contacts_kept,
       sum(total_subscribed) OVER up_to / nullif(sum(total_subscribed) OVER whole, 0)
           AS subscriptions_kept
FROM (SELECT job, campaign, {CONVERSION_AGGREGATES}, coalesce(sum(duration), 0)::BIGINT AS talk_seconds
      FROM clean WHERE campaign >= 1 GROUP BY job, campaign)
WINDOW whole AS (PARTITION BY job), up_to AS (PARTITION BY job ORDER BY campaign)
"""

CONVERSION_BY_PREVIOUS_OUTCOME = f"""{WITH_CLEAN}
SELECT poutcome,
       CASE WHEN pdays >= 365 THEN '365+' WHEN pdays >= 180 THEN '180-364'
            WHEN pdays >= 90 THEN '90-179' WHEN pdays >= 0 THEN '0-89'
            WHEN pdays < 0 THEN 'never' ELSE 'unknown' END AS recency,
       {CONVERSION_AGGREGATES},
       avg(subscribed::INT) / (SELECT nullif(avg(subscribed::INT), 0) FROM clean) AS lift
FROM clean GROUP BY poutcome, recency
"""

CONVERSION_BY_BALANCE_DECILE = f"""{WITH_CLEAN}
SELECT decile, min(balance) AS min_balance, max(balance) AS max_balance, {CONVERSION_AGGREGATES}
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY balance) - 1) // count(*) OVER ())::INT AS decile
      FROM clean WHERE balance IS NOT NULL)
GROUP BY decile
"""

SEGMENT_CONFIDENCE_RANKING = f"""{WITH_CLEAN},
segments AS (
    SELECT job, marital, count(subscribed) AS n, count(*) FILTER (subscribed) AS k, k / n AS p,
           p + 1.96 ** 2 / (2 * n) AS centre, 1 + 1.96 ** 2 / n AS scale,
           1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n * n)) AS margin
    FROM clean WHERE marital IS NOT NULL AND subscribed IS NOT NULL GROUP BY job, marital)
SELECT *, row_number() OVER (ORDER BY rate_low DESC, job, marital) AS segment_rank
FROM (SELECT job, marital, n AS answered, k AS total_subscribed,
             if(k = 0, 0, (centre - margin) / scale) AS rate_low,
             if(k = n, 1, (centre + margin) / scale) AS rate_high
      FROM segments)
"""

FREQUENT_PROFILES = f"""{WITH_CLEAN}
SELECT {_PROFILE}, count(*) AS approx_contacts
FROM clean GROUP BY {_PROFILE} HAVING count(*) >= 0.002 * (SELECT count(*) FROM clean)
"""

_CLASSES = {
    **{
        name: f'"{name}"'
        for name in "job marital education default contact poutcome".split()
    },
    "month": "CASE WHEN year(contact_date) = 1900 THEN month(contact_date) ELSE 0 END",
    **{
        name: f"""CASE WHEN {name} IS NOT NULL THEN
            10 * (rank() OVER (ORDER BY {name} NULLS LAST) - 1) // count({name}) OVER () END"""
        for name in "age balance duration campaign pdays previous".split()
    },
}
_CLASSIFIED = " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, ({expr})::VARCHAR AS class, subscribed
        FROM clean WHERE subscribed IS NOT NULL""" for name, expr in _CLASSES.items()
)

FIELD_INFORMATION = f"""{WITH_CLEAN},
cells AS (
    SELECT field_name, class, count(*) AS joint, sum(joint) OVER (PARTITION BY field_name) AS total,
           sum(joint) OVER (PARTITION BY field_name, class) AS of_class,
           sum(joint) OVER (PARTITION BY field_name, subscribed) AS of_answer
    FROM ({_CLASSIFIED}) GROUP BY field_name, class, subscribed)
SELECT *, (row_number() OVER (ORDER BY information_bits DESC, field_name))::INT AS field_rank
FROM (SELECT field_name, count(DISTINCT [class]) AS class_count,
             round(sum(joint / total * log2(joint * total / (of_class * of_answer))), 9)
                 AS information_bits
      FROM cells GROUP BY field_name)
"""
