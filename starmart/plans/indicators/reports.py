"""Time-series reports over current values: one row per country, indicator and year.

The input is already deduplicated, so redelivered data does not skew window partitions. A series
window has one row per year, and an indicator window has one row per country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    floor,
    lag,
    last,
    lead,
    least,
    lit,
    log2,
    max_by,
    median,
    rank,
    regr_intercept,
    regr_slope,
    sequence,
    stddev_pop,
    when,
    zeroifnull,
)

from starmart.functions.numbers import safe_divide
from starmart.operators.joins import join_lookup
from starmart.operators.reshape import stack
from starmart.plans.indicators.records import OBSERVATION_KEY, SERIES_KEY
from starmart.session import checkpoint, materialize

RESIDENTS = "POP.RESIDENTS"
# Maps each headline indicator code to its panel column name.
HEADLINE_INDICATORS = {
    "ECO.OUTPUT": "total_output",
    RESIDENTS: "residents",
    "PRC.BASKET": "price_index",
    "LAB.JOBLESS": "jobless_share",
}
COUNTRY_YEAR_KEY = ("country_code", "year")
DECIMALS = 9
MAX_BINARY_EXPONENT = 1023

# Upper quartile of the standard normal. Converts median absolute deviation units to z-scores.
NORMAL_QUARTILE = 0.6745


def build_country_year_panel(values: DataFrame) -> DataFrame:
    """Pivot the headline indicators by country and year, and add output per capita."""
    indicator = col("indicator_code")
    value = col("value")
    columns = [
        F.max(when(indicator == code, value)).alias(name)
        for code, name in HEADLINE_INDICATORS.items()
    ]
    panel = (
        values.filter(indicator.isin(*HEADLINE_INDICATORS))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(*columns)
    )
    return panel.withColumn(
        "output_per_resident", safe_divide("total_output", "residents")
    )


def rank_countries(values: DataFrame) -> DataFrame:
    """Rank countries by their latest value per indicator, and report its staleness in years."""
    latest = values.groupBy("indicator_code", "country_code").agg(
        F.max("year").alias("latest_year"), max_by("value", "year").alias("value")
    )
    window = Window.partitionBy("indicator_code").orderBy(desc("value"))
    year = col("latest_year").cast("bigint")
    return latest.select(
        "*",
        rank().over(window).cast("bigint").alias("country_rank"),
        count("*").over(_with_unbounded_frame(window)).alias("country_count"),
        (F.max(year).over(_with_unbounded_frame(window)) - year).alias("years_behind"),
    )


def build_world_summary(values: DataFrame) -> DataFrame:
    """Compute the range, exact median and population-weighted mean per indicator and year.

    Each country is weighted by its latest positive population as of that year. Countries without
    a weight are excluded from the mean only.
    """
    values = materialize(values, "current-values")
    value, weight = col("value"), col("weight")
    population = when((col("indicator_code") == RESIDENTS) & (value > 0), value)
    window = Window.partitionBy("country_code").orderBy("year")
    weights = values.groupBy(*COUNTRY_YEAR_KEY).agg(F.max(population).alias("weight"))
    weights = weights.withColumn("weight", last(weight, ignorenulls=True).over(window))
    return (
        join_lookup(values, checkpoint(weights), COUNTRY_YEAR_KEY)
        .groupBy("indicator_code", "year")
        .agg(
            count("*").alias("country_count"),
            F.min(value).alias("min_value"),
            median(value).alias("median_value"),
            F.max(value).alias("max_value"),
            count(weight).alias("weighted_countries"),
            F.sum(weight).alias("residents_covered"),
            F.round(F.sum(value * weight) / F.sum(weight), DECIMALS).alias(
                "weighted_mean"
            ),
        )
    )


def compute_yearly_change(values: DataFrame) -> DataFrame:
    """Compute the change between consecutive years and a five-calendar-year moving average."""
    window = _series_window()
    is_consecutive = lag("year").over(window) == _year_as_bigint() - 1
    five_year_window = window.rangeBetween(-4, Window.currentRow)
    metrics = values.withColumns(
        {
            "previous": when(is_consecutive, lag("value").over(window)),
            "mean_5y": F.round(avg("value").over(five_year_window), DECIMALS),
            "years_in_mean": count("*").over(five_year_window).cast("int"),
        }
    )
    change = col("value") - col("previous")
    return metrics.select(
        *OBSERVATION_KEY,
        "value",
        change.alias("abs_change"),
        safe_divide(change, F.abs("previous")).alias("rel_change"),
        "mean_5y",
        "years_in_mean",
    )


def fill_gaps(values: DataFrame, max_gap_years: int = 100) -> DataFrame:
    """Add missing years within each series, with linearly interpolated and forward-filled values.

    Observations more than `max_gap_years` apart suggest a mistyped year, so that gap is not filled.
    """
    window, value = _series_window(), col("value")
    span, step = col("span"), col("step")
    with_deltas = values.withColumns(
        {
            "span": lead("year").over(window) - _year_as_bigint(),
            "rise": lead(value).over(window) - value,
        }
    )
    last_step = when(span <= max_gap_years, span - 1).otherwise(0).cast("int")
    interpolated = F.round(value + col("rise") * step / span, DECIMALS)
    return with_deltas.withColumn("step", explode(sequence(lit(0), last_step))).select(
        *SERIES_KEY,
        (col("year") + step).alias("year"),
        when(step > 0, interpolated).otherwise(value).alias("value"),
        value.alias("carried_value"),
        (step > 0).alias("is_filled"),
    )


def compute_coverage(values: DataFrame) -> DataFrame:
    """Compute the country count, year range, density and longest gap for each indicator."""
    gap = zeroifnull(_year_as_bigint() - lag("year").over(_series_window()) - 1)
    series_stats = (
        values.withColumn("gap", gap)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.max("gap").alias("gap"),
        )
    )
    span = F.max("last_year").cast("double") - F.min("first_year") + 1
    return series_stats.groupBy("indicator_code").agg(
        count("*").alias("country_count"),
        F.sum("years").alias("value_count"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        (F.sum("years") / (count("*") * span)).alias("density"),
        F.max("gap").alias("longest_gap"),
        count_if(col("gap") == 0).alias("unbroken_series"),
    )


def compute_headline_correlation(values: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Compute the Pearson correlation of each indicator with each headline indicator.

    Each value joins to a single panel row on country and year, producing at most four pairs.
    """
    indicator = col("indicator_code")
    headline = col("headline_code")
    values = materialize(values, "current-values")
    joined = join_lookup(
        values, checkpoint(build_country_year_panel(values)), COUNTRY_YEAR_KEY
    )
    projections = [
        {"headline_code": lit(code), "base": col(HEADLINE_INDICATORS[code])}
        for code in HEADLINE_INDICATORS
    ]
    # Correlate each pair of headline indicators once, then mirror it to guarantee exact symmetry.
    both_headlines = indicator.isin(*HEADLINE_INDICATORS)
    pairs = stack(joined, ["indicator_code", "value"], projections).filter(
        col("base").isNotNull() & (~both_headlines | (headline < indicator))
    )
    pairs = _rescale_columns(
        pairs, ["headline_code", "indicator_code"], ["base", "value"]
    )
    both_vary = (F.min("base") < F.max("base")) & (F.min("value") < F.max("value"))
    pearson = safe_divide(
        covar_pop("base", "value"), stddev_pop("base") * stddev_pop("value")
    )
    correlations = pairs.groupBy(headline, indicator).agg(
        count("*").alias("pair_count"),
        when(both_vary, F.round(pearson, DECIMALS)).alias("correlation"),
    )
    symmetric_projections = [
        {"headline_code": headline, "indicator_code": indicator},
        {"headline_code": when(both_headlines, indicator), "indicator_code": headline},
    ]
    return (
        stack(correlations, ["pair_count", "correlation"], symmetric_projections)
        .filter(headline.isNotNull() & (col("pair_count") >= min_pairs))
        .select(headline, indicator, "pair_count", "correlation")
    )


def find_outliers(
    values: DataFrame, threshold: float = 3.5, min_years: int = 5
) -> DataFrame:
    """Find outliers within each series using the modified z-score of Iglewicz and Hoaglin."""
    window = Window.partitionBy(*SERIES_KEY)
    deviation = col("value") - col("series_median")
    return (
        values.withColumns(
            {
                "years": count("*").over(window),
                "series_median": median("value").over(window),
            }
        )
        .filter(col("years") >= min_years)
        .withColumn("series_mad", median(F.abs(deviation)).over(window))
        .withColumn("score", safe_divide(NORMAL_QUARTILE * deviation, "series_mad"))
        .filter(F.abs("score") > threshold)
        .select(*OBSERVATION_KEY, "value", "series_median", "series_mad", "score")
    )


def forecast_trend(values: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares line to each series and forecast the year after its last observation."""
    next_year = (
        F.max(_year_as_bigint()).over(_with_unbounded_frame(_series_window())) + 1
    )
    # Use the forecast year as the origin so that the regression intercept is the forecast.
    offset = _year_as_bigint() - col("forecast_year")
    return (
        values.withColumn("forecast_year", next_year)
        .groupBy(*SERIES_KEY, "forecast_year")
        .agg(
            count("*").alias("year_count"),
            F.round(regr_slope("value", offset), DECIMALS).alias("slope"),
            F.round(regr_intercept("value", offset), DECIMALS).alias("forecast"),
        )
        .filter(col("year_count") >= min_years)
        .select(*SERIES_KEY, "year_count", "slope", "forecast_year", "forecast")
    )


def _rescale_columns(
    df: DataFrame, group_keys: list[str], columns: list[str]
) -> DataFrame:
    """Scale each column so that its maximum absolute value per group is close to 1.

    This avoids overflow and underflow when squaring. Dividing by a power of two loses no precision.
    """

    def scale_factor(name: str) -> Column:
        exponent = floor(log2(F.max(F.abs(name))))
        return F.pow(2, least(zeroifnull(exponent), lit(MAX_BINARY_EXPONENT)))

    scales = df.groupBy(*group_keys).agg(
        *(scale_factor(name).alias(f"_{name}_scale") for name in columns)
    )
    scaled = {name: col(name) / col(f"_{name}_scale") for name in columns}
    return join_lookup(df, checkpoint(scales), group_keys).withColumns(scaled)


def _year_as_bigint() -> Column:
    """Cast `year` to bigint so that differences between mistyped years cannot overflow."""
    return col("year").cast("bigint")


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy(_year_as_bigint())


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
