"""The daily price service: landed response pages, the lake price fact and price analytics.

Response bodies are parsed on the executors; a page that is truncated or an error
response contributes no records. Record values arrive as JSON strings or numbers
and are kept as text until typed: a price is a plain decimal (optional minus,
digits, optional fraction) and a period a strict ``yyyy-MM-dd`` date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.parse import PLAIN_NUMBER, date_literal, plain_decimal, strict_date, timestamp_literal
from strata.operators.asof import asof_lookup
from strata.operators.scd2 import OPEN_END
from strata.plans import model as M
from strata.plans.wells import silver_for_day
from strata.plans.extracts import licensed_by_month
from strata.session import fresh_dir
from strata.sources.files import dated_scan, land_dated
from strata.sources.json_pages import json_flatten

PAGE_COLUMNS = ["response_id", "run_date", "series_id", "page", "fetched_at"]


def flatten_responses(responses: DataFrame) -> DataFrame:
    """One row per record of every successful response page, with the page's columns."""
    ok = responses.filter(F.col("status_code") == 200)
    return json_flatten(ok, "body", M.PRICE_RECORD_FIELDS, keep=PAGE_COLUMNS)


def parsed_points(flat: DataFrame) -> DataFrame:
    """Records whose period is a strict date and whose value is a plain decimal.

    ``price_date`` is the date, ``price`` the exact value (up to 10 decimals) and ``cents`` the value
    rounded once, from its text, to 2 decimals; NULL when it does not fit ``decimal(10,2)``.
    """
    return (flat.withColumns({"price_date": strict_date("period", "yyyy-MM-dd"),
                              "price": plain_decimal("value", PLAIN_NUMBER, 30, 10),
                              "cents": plain_decimal("value", PLAIN_NUMBER)})
            .filter(F.col("price_date").isNotNull() & F.col("price").isNotNull()))


def series_day(flat: DataFrame, run_date: _dt.date, series: str) -> DataFrame:
    return flat.filter((F.col("run_date") == date_literal(run_date)) & (F.col("series_id") == F.lit(series)))


def latest_observations_of(flat: DataFrame, run_date: _dt.date, series: str, now: _dt.datetime) -> DataFrame:
    """The staging rows of one run and series: every record that the run fetched."""
    return series_day(flat, run_date, series).select(*M.BRONZE_PRICE_FIELDS, timestamp_literal(now).alias("IngestionDate"))


def lake_prices(bronze: DataFrame, now: _dt.datetime) -> DataFrame:
    """Lake price fact rows: drop rows without a usable value, keep a bad period as NULL."""
    value = plain_decimal("value", PLAIN_NUMBER)
    return (bronze.filter(F.col("period").isNotNull() & value.isNotNull())
            .select(strict_date("period", "yyyy-MM-dd").alias("PriceDate"),
                    value.alias("OilPrice_USD"),
                    F.col("series-description").alias("SeriesDescription"),
                    timestamp_literal(now).alias("Loaded_At")))


def _pick(spark: SparkSession, data_dir: str, run_date, latest: bool = True) -> tuple[DataFrame, _dt.date]:
    resp = M.responses(spark, data_dir)
    return resp, M.pick_day(resp, run_date, latest)


# Jobs ---------------------------------------------------------------------------------

def price_json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every landed response page, one row each."""
    return flatten_responses(M.responses(spark, data_dir))


def latest_observations(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                        series: str = M.CRUDE_SERIES) -> DataFrame:
    """Staging price rows of one run (default the latest) and series."""
    resp, day = _pick(spark, data_dir, run_date)
    return latest_observations_of(flatten_responses(resp), day, series, M.clock(day))


def price_fetch_land(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                     series: str = M.CRUDE_SERIES, root: str | None = None) -> DataFrame:
    """Land one run's records of one series as the bronze price table and read them back.

    Default run date: the latest. The five record fields are kept as text.
    """
    root = root or fresh_dir(spark, "price_fetch_land")
    resp, day = _pick(spark, data_dir, run_date)
    rows = series_day(flatten_responses(resp), day, series).select(*M.BRONZE_PRICE_FIELDS)
    land_dated(rows, root, "bronze_price", day)
    return dated_scan(spark, root, "bronze_price", day, M.BRONZE_PRICE_SCHEMA)


def price_bronze_to_lake(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                         series: str = M.CRUDE_SERIES, root: str | None = None) -> DataFrame:
    """Type one run's bronze price rows into the lake price fact, in that run's folder."""
    root = root or fresh_dir(spark, "price_bronze_to_lake")
    resp, day = _pick(spark, data_dir, run_date)
    bronze = price_fetch_land(spark, data_dir, day, series, root)
    land_dated(lake_prices(bronze, M.clock(day)), root, "lake_price", day)
    return dated_scan(spark, root, "lake_price", day, M.LAKE_PRICE_SCHEMA)


def latest_price_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest valid price of every series, from the most recently fetched response."""
    pts = parsed_points(price_json_flatten(spark, data_dir))
    best = pts.groupBy("series_id").agg(F.max(F.struct("price_date", "fetched_at", "price", "cents")).alias("b"))
    return best.select("series_id", F.col("b.price_date").alias("price_date"),
                       F.col("b.cents").alias("value"), F.col("b.fetched_at").alias("fetched_at"))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates whose value differs between landed responses (after rounding to cents)."""
    pts = parsed_points(price_json_flatten(spark, data_dir))
    return (pts.groupBy("series_id", "price_date")
            .agg(F.count_distinct("cents").alias("distinct_values"), F.min("cents").alias("min_value"),
                 F.max("cents").alias("max_value"), F.min("run_date").alias("first_run"),
                 F.max("run_date").alias("last_run"))
            .filter(F.col("distinct_values") > 1))


def vintages(points: DataFrame) -> DataFrame:
    """When each value of a series' day was known, from typed ``points`` of all runs.

    A run's value is that of its response fetched last, ties taking the greatest. It is known from its run on
    until a later run brings another one. Returns ``series_id``, ``price_date``, ``known_from``, ``known_to``, ``value``.
    """
    runs = (points.filter(F.col("cents").isNotNull()).groupBy("series_id", "price_date", "run_date")
            .agg(F.max(F.struct("fetched_at", "cents"))["cents"].alias("value")))
    later = Window.partitionBy("series_id", "price_date").orderBy("run_date")
    return (runs.withColumn("before", F.lag("value").over(later))
            .filter(F.col("before").isNull() | (F.col("before") != F.col("value")))
            .select("series_id", "price_date", F.col("run_date").alias("known_from"),
                    F.coalesce(F.lead("run_date").over(later), date_literal(OPEN_END)).alias("known_to"), "value"))


def prices_known_on(versions: DataFrame, day: _dt.date | str) -> DataFrame:
    """The price of every series' day as a report on ``day`` could know it."""
    at = date_literal(day)
    return versions.filter((F.col("known_from") <= at) & (F.col("known_to") > at)).select("series_id", "price_date", "value")


def price_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price with the time it was the latest known, over all landed responses."""
    return vintages(parsed_points(price_json_flatten(spark, data_dir)))


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays inside each series' observed span with no valid price in any response.

    The calendar of each series is generated from its span (one row per day),
    then anti-joined with the observed dates.
    """
    seen = parsed_points(price_json_flatten(spark, data_dir)).select("series_id", "price_date").distinct()
    spans = seen.groupBy("series_id").agg(F.min("price_date").alias("lo"), F.max("price_date").alias("hi"))
    calendar = spans.select("series_id", F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    weekdays = calendar.filter(~F.dayofweek("missing_date").isin(1, 7))
    return weekdays.join(seen, (weekdays["series_id"] == seen["series_id"])
                         & (weekdays["missing_date"] == seen["price_date"]), "left_anti")


def price_stats(prices: DataFrame, period: Column, name: str) -> DataFrame:
    """Row count, mean, minimum and maximum price per period."""
    return (prices.groupBy(period.alias(name))
            .agg(F.count(F.lit(1)).alias("days"),
                 (F.sum("OilPrice_USD").cast("double") / F.count("OilPrice_USD")).alias("avg_price"),
                 F.min("OilPrice_USD").alias("min_price"), F.max("OilPrice_USD").alias("max_price")))


def price_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum oil price per calendar month."""
    return price_stats(M.table(spark, data_dir, "oil_prices"), F.trunc("PriceDate", "month"), "month")


def price_trend_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, minimum and maximum oil price per calendar year."""
    return price_stats(M.table(spark, data_dir, "oil_prices"), F.year("PriceDate"), "year")


def moving_average(prices: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-calendar-day mean price for every price date.

    Each price is copied to the ``days`` dates whose window holds it, and the
    copies are summed per date: a fixed fan-out and an ordinary aggregation
    instead of a window over the whole series in one task.
    """
    spread = prices.select(F.col("OilPrice_USD"),
                           F.explode(F.sequence(F.col("PriceDate"), F.date_add("PriceDate", days - 1)))
                           .alias("__day"))
    window = spread.groupBy("__day").agg(F.sum("OilPrice_USD").alias("__sum"),
                                         F.count("OilPrice_USD").alias("days_in_window"))
    return (prices.join(window, prices["PriceDate"] == window["__day"], "left")
            .select("PriceDate", F.col("OilPrice_USD").alias("price"),
                    (F.col("__sum").cast("double") / F.col("days_in_window")).alias("ma_30d"),
                    F.col("days_in_window")))


def price_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-calendar-day moving average of the oil price for every price date."""
    return moving_average(M.table(spark, data_dir, "oil_prices"), 30)


def licence_price_asof(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """For each licensed silver well (latest day by default), the price in force on its issue date."""
    silver, _ = silver_for_day(spark, data_dir, run_date, latest=True)
    wells = silver.filter(F.col("LicenceIssueDate").isNotNull()).select("WellID", "LicenceIssueDate")
    prices = M.table(spark, data_dir, "oil_prices").select("PriceDate", "OilPrice_USD")
    out = asof_lookup(wells, "LicenceIssueDate", prices, "PriceDate", ["OilPrice_USD"], matched_date="PriceDate")
    return out.select("WellID", "LicenceIssueDate", "PriceDate", "OilPrice_USD")


def monthly_activity(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """(month, licensed, price) over the months with both wells licensed and a price."""
    silver, _ = silver_for_day(spark, data_dir, run_date, latest=True)
    licensed = licensed_by_month(silver).withColumnRenamed("wells", "licensed")
    prices = M.table(spark, data_dir, "oil_prices")
    monthly = prices.groupBy(F.trunc("PriceDate", "month").alias("month")).agg(
        (F.sum("OilPrice_USD").cast("double") / F.count("OilPrice_USD")).alias("price"))
    return licensed.join(monthly, "month").select("month", F.col("licensed").cast("double"), "price")


def activity_vs_price(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Pearson correlation of wells licensed per month with the monthly mean price."""
    m = monthly_activity(spark, data_dir, run_date)
    n = F.count(F.lit(1))
    corr = F.try_divide(F.covar_samp("licensed", "price"),
                        F.stddev_samp("licensed") * F.stddev_samp("price"))
    ok = (n >= 2) & (F.var_samp("licensed") > 0) & (F.var_samp("price") > 0)
    return m.agg(n.alias("months"), F.when(ok, corr).alias("correlation"))


def drilling_price_fit(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None) -> DataFrame:
    """Least-squares line licensed = intercept + slope * price over the common months."""
    m = monthly_activity(spark, data_dir, run_date)
    n = F.count(F.lit(1))
    slope = F.covar_samp("licensed", "price") / F.var_samp("price")
    ok = (n >= 2) & (F.var_samp("price") > 0)
    r = F.try_divide(F.covar_samp("licensed", "price"),
                     F.stddev_samp("licensed") * F.stddev_samp("price"))
    fit = m.agg(n.alias("months"), F.when(ok, slope).alias("slope"),
                F.avg("licensed").alias("my"), F.avg("price").alias("mx"),
                F.when(ok & (F.var_samp("licensed") > 0), r * r).alias("r2"))
    return fit.select("months", "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "r2")
