"""DuckDB SQL equivalents of the indicator jobs, run against the landing tables."""

from starmart.plans.sql import number

_SERIES = "country_code, indicator_code"
_KEY = f"{_SERIES}, year"
_HEADLINE_CODES = "('ECO.OUTPUT', 'POP.RESIDENTS', 'PRC.BASKET', 'LAB.JOBLESS')"
_NEWEST_FIRST = "written_at DESC NULLS LAST, row_id DESC, series_no DESC, entry_no DESC"
_PARSED_COLUMNS = f"""
    try_cast(trunc({number("year_text", "DOUBLE")}) AS INT) AS year,
    CASE WHEN isfinite({number("value_text", "DOUBLE")}) THEN try_cast(value_text AS DOUBLE) END
        AS value
"""
PADDED_CODE = "country_code || repeat(' ', greatest(0, 3 - length(country_code)))"

_ALL_SERIES = """
SELECT * EXCLUDE (indicators), generate_subscripts(indicators, 1) AS series_no,
       unnest(indicators, max_depth := 2)
FROM country_records
"""

YEAR_ENTRIES = f"""
SELECT *, {_PARSED_COLUMNS}
FROM (SELECT * EXCLUDE (year_entries), generate_subscripts(year_entries, 1) AS entry_no,
             unnest(year_entries, max_depth := 2)
      FROM ({_ALL_SERIES}))
"""

OBSERVATIONS = f"""
SELECT * FROM ({YEAR_ENTRIES})
WHERE country_code || indicator_code IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
"""

INDICATOR_FACT = f"SELECT {_KEY}, value FROM ({OBSERVATIONS})"

COUNTRY_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY country_code, country_name NULLS FIRST) AS country_skey, *
FROM (SELECT DISTINCT {PADDED_CODE} AS country_code, country_name FROM ({OBSERVATIONS}))
"""

INDICATOR_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY indicator_code, indicator_name NULLS FIRST) AS indicator_skey, *
FROM (SELECT DISTINCT indicator_code, indicator_name FROM ({OBSERVATIONS}))
"""

ENTRY_AUDIT = f"""
SELECT drop_date,
       CASE WHEN country_code IS NULL THEN 'no_country'
            WHEN indicator_code IS NULL THEN 'no_indicator'
            WHEN year_text IS NULL THEN 'no_year'
            WHEN coalesce(value_text, '') = '' THEN 'no_value'
            WHEN value IS NULL THEN 'bad_value'
            WHEN year IS NULL THEN 'bad_year' ELSE 'kept' END AS outcome,
       count(*) AS entry_count, count(DISTINCT row_id) AS record_count
FROM ({YEAR_ENTRIES}) GROUP BY ALL
"""

CURRENT_VALUES = f"""
SELECT {_KEY}, value, row_id AS source_row_id FROM ({OBSERVATIONS})
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY {_NEWEST_FIRST}) = 1
"""
_WITH_CURRENT = (
    f"WITH latest AS MATERIALIZED (SELECT {_KEY}, value FROM ({CURRENT_VALUES}))"
)

REVISION_LOG = f"""
SELECT {_KEY}, drop_date, lag(drop_date) OVER by_drop AS previous_drop,
       lag(value) OVER by_drop AS old_value, value AS new_value,
       coalesce(written_at < lag(written_at) OVER by_drop, false) AS is_stale
FROM (SELECT * FROM ({OBSERVATIONS})
      QUALIFY row_number() OVER (PARTITION BY {_KEY}, drop_date ORDER BY {_NEWEST_FIRST}) = 1)
WINDOW by_drop AS (PARTITION BY {_KEY} ORDER BY drop_date)
QUALIFY old_value <> new_value
"""

FILE_ENTRIES = f"""
WITH files AS (
    SELECT file_id,
           CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]') END AS items
    FROM indicator_files),
countries AS (
    SELECT file_id, generate_subscripts(items, 1) AS record_no, unnest(items) AS item FROM files),
series AS (
    SELECT file_id, record_no, item ->> 'Country Code' AS country_code,
           item ->> 'Country Name' AS country_name,
           generate_subscripts(json_extract(item, '$.Indicators[*]'), 1) AS series_no,
           unnest(json_extract(item, '$.Indicators[*]')) AS one
    FROM countries),
entries AS (
    SELECT * EXCLUDE (one), one ->> 'Indicator Code' AS indicator_code,
           one ->> 'Indicator Name' AS indicator_name,
           generate_subscripts(json_extract(one, '$.Years[*]'), 1) AS entry_no,
           unnest(json_extract(one, '$.Years[*]')) AS entry
    FROM series)
SELECT *, {_PARSED_COLUMNS}
FROM (SELECT *, entry ->> 'Year' AS year_text, entry ->> 'Indicator Value for Year' AS value_text
      FROM entries WHERE json_type(entry) <> 'NULL')
"""

ARCHIVED_ENTRIES = f"""
SELECT file_id, country_code, country_name, indicator_code, indicator_name, year, value
FROM ({FILE_ENTRIES})
"""

EXPORTED_SERIES = f"""{_WITH_CURRENT},
named AS (SELECT * FROM ({_ALL_SERIES}) WHERE country_code || indicator_code IS NOT NULL)
SELECT {_SERIES}, country_name, indicator_name,
       string_agg(year::VARCHAR, ',' ORDER BY year) AS year_list,
       arg_min(value, year) AS first_value, arg_max(value, year) AS last_value
FROM latest
JOIN (SELECT country_code, min(country_name) AS country_name FROM named GROUP BY ALL)
    USING (country_code)
JOIN (SELECT indicator_code, min(indicator_name) AS indicator_name FROM named GROUP BY ALL)
    USING (indicator_code)
GROUP BY ALL
"""

COUNTRY_YEAR_PANEL = f"""{_WITH_CURRENT}
SELECT country_code, year,
       max(value) FILTER (indicator_code = 'ECO.OUTPUT') AS total_output,
       max(value) FILTER (indicator_code = 'POP.RESIDENTS') AS residents,
       max(value) FILTER (indicator_code = 'PRC.BASKET') AS price_index,
       max(value) FILTER (indicator_code = 'LAB.JOBLESS') AS jobless_share,
       total_output / nullif(residents, 0) AS output_per_resident
FROM latest WHERE indicator_code IN {_HEADLINE_CODES} GROUP BY country_code, year
"""

COUNTRY_RANKING = f"""{_WITH_CURRENT}
SELECT indicator_code, country_code, year AS latest_year, value,
       rank() OVER (PARTITION BY indicator_code ORDER BY value DESC) AS country_rank,
       count(*) OVER (PARTITION BY indicator_code) AS country_count,
       max(year::BIGINT) OVER (PARTITION BY indicator_code) - year AS years_behind
FROM (SELECT * FROM latest QUALIFY year = max(year) OVER (PARTITION BY {_SERIES}))
"""

YEARLY_CHANGE = f"""{_WITH_CURRENT}
SELECT a.*, a.value - max(b.value) FILTER (b.year = a.year::BIGINT - 1) AS abs_change,
       abs_change / nullif(abs(max(b.value) FILTER (b.year = a.year::BIGINT - 1)), 0) AS rel_change,
       round(avg(b.value ORDER BY b.year), 9) AS mean_5y, count(*)::INT AS years_in_mean
FROM latest a JOIN latest b USING ({_SERIES})
WHERE b.year BETWEEN a.year::BIGINT - 4 AND a.year
GROUP BY {_SERIES}, a.year, a.value
"""

FILLED_SERIES = f"""{_WITH_CURRENT},
gaps AS (
    SELECT *, lead(year::BIGINT) OVER by_year - year AS span, lead(value) OVER by_year AS next_value
    FROM latest WINDOW by_year AS (PARTITION BY {_SERIES} ORDER BY year)
    QUALIFY span BETWEEN 2 AND 100)
SELECT *, value AS carried_value, false AS is_filled FROM latest
UNION ALL
SELECT {_SERIES}, (year + step)::INT, round(value + (next_value - value) * step / span, 9),
       value, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps)
"""

COVERAGE = f"""{_WITH_CURRENT}
SELECT indicator_code, count(DISTINCT country_code) AS country_count, count(*) AS value_count,
       min(year) AS first_year, max(year) AS last_year,
       value_count / (country_count * (last_year::BIGINT - first_year + 1)) AS density,
       coalesce(max(gap), 0) AS longest_gap,
       country_count - count(DISTINCT country_code) FILTER (gap > 0) AS unbroken_series
FROM (SELECT *, year::BIGINT - lag(year) OVER (PARTITION BY {_SERIES} ORDER BY year) - 1 AS gap
      FROM latest)
GROUP BY indicator_code
"""

WORLD_SUMMARY = f"""{_WITH_CURRENT}
SELECT v.indicator_code, v.year, count(*) AS country_count, min(v.value) AS min_value,
       median(v.value) AS median_value, max(v.value) AS max_value,
       count(w.value) AS weighted_countries, sum(w.value) AS residents_covered,
       round(sum(v.value * w.value) / sum(w.value), 9) AS weighted_mean
FROM latest v
ASOF LEFT JOIN (FROM latest WHERE indicator_code = 'POP.RESIDENTS' AND value > 0) w
    ON v.country_code = w.country_code AND v.year >= w.year
GROUP BY v.indicator_code, v.year
"""

HEADLINE_CORRELATION = f"""{_WITH_CURRENT}
SELECT h.indicator_code AS headline_code, o.indicator_code, count(*) AS pair_count,
       CASE WHEN count(DISTINCT h.value) > 1 AND count(DISTINCT o.value) > 1
            THEN round(corr(h.value, o.value), 9) END AS correlation
FROM latest h JOIN latest o USING (country_code, year)
WHERE h.indicator_code IN {_HEADLINE_CODES} AND o.indicator_code <> h.indicator_code
GROUP BY h.indicator_code, o.indicator_code HAVING count(*) >= 3
"""

VALUE_OUTLIERS = f"""{_WITH_CURRENT}
SELECT *, median(abs(value - series_median)) OVER (PARTITION BY {_SERIES}) AS series_mad,
       0.6745 * (value - series_median) / nullif(series_mad, 0) AS score
FROM latest
JOIN (SELECT {_SERIES}, median(value) AS series_median
      FROM latest GROUP BY ALL HAVING count(*) >= 5)
    USING ({_SERIES})
QUALIFY abs(score) > 3.5
"""

# The forecast is a weighted sum of the values. Exact integer weights keep the result independent
# of row order when a mistyped year is combined with a very large value.
TREND_FORECAST = f"""{_WITH_CURRENT}
SELECT {_SERIES}, count(*) AS year_count, round(regr_slope(value, year), 9) AS slope,
       max(year)::BIGINT + 1 AS forecast_year,
       round(sum(weight * value ORDER BY year) / sum(weight), 9) AS forecast
FROM (SELECT *, sum(age * age) OVER series - age * sum(age) OVER series AS weight
      FROM (SELECT *, max(year::HUGEINT) OVER (PARTITION BY {_SERIES}) + 1 - year AS age
            FROM latest)
      WINDOW series AS (PARTITION BY {_SERIES}))
GROUP BY {_SERIES} HAVING count(*) >= 3
"""
