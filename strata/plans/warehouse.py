"""The whole daily load and the warehouse's catalog and archives.

Layout under a storage root::

    bronze_well/run_date=D        registry extract as landed (24 text columns)
    bronze_price_pages/run_date=D price-service response pages as landed
    bronze_price/run_date=D       the crude series' records as five text fields
    silver_well/, quarantine_well/run_date=D
    lake_price/run_date=D         typed lake price fact
    staging/silver_wells, staging/oil_price   reloaded every run
    gold/<table>/run_date=D       state of each gold table after the load of D; of the two
                                  Type 2 dimensions, the current versions only
    gold/<dimension>/closed/      versions by the load that expired them
    archive/<table>/run_date=D    the day's exports
    _loads                        one log row per finished load

A load reads the gold state of the latest logged load before its own date (or the
stored initial tables), so re-running a day replaces that day's folders and ends
as after one clean run; later days are then re-run in order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parse import date_literal
from strata.plans import model as M
from strata.plans import progress
from strata.plans.parallel import run_all
from strata.plans.gold import gold_path, refresh_gold, reload_snapshot, sliced, summary
from strata.plans.prices import flatten_responses, lake_prices, latest_observations_of
from strata.plans.reports import trend
from strata.plans.wells import clean_day, silver_for_day, stage_silver
from strata.session import fresh_dir
from strata.sources.catalog import create_namespace, recreate_empty_table, register_table, register_view
from strata.sources.files import dated_path, dated_scan, land_dated, replace_folder
from strata.operators.scd2 import split_current

RESPONSE_SCHEMA = ("response_id bigint, run_date date, series_id string, page int, "
                   "fetched_at timestamp_ntz, status_code int, body string")

# The model's tables: catalog name, schema and folder under the storage root.
MODEL_TABLES = {
    "staging.Silver_Wells": (M.STAGING_WELL_SCHEMA, "staging/silver_wells"),
    "staging.OilPrice": (M.STAGING_PRICE_SCHEMA, "staging/oil_price"),
    "gold.Dim_Operator": (M.DIM_OPERATOR_SCHEMA, "gold/operators/current"),
    "gold.Dim_Well": (M.DIM_WELL_SCHEMA, "gold/wells/current"),
    "gold.Dim_LicenceStatus": (M.DIM_STATUS_SCHEMA, "gold/statuses/current"),
    "gold.Dim_WellType": (M.DIM_TYPE_SCHEMA, "gold/types/current"),
    "gold.Fact_OilPrice": (M.FACT_PRICE_SCHEMA, "gold/prices/current"),
    "gold.Fact_WellSnapshot": (M.FACT_SNAPSHOT_SCHEMA, "gold/snapshot/current"),
}
# The gold tables stored in slices; their catalog names are views over these.
SLICED = ("operators", "wells")
# Which stored input table holds the initial state of each gold table.
MODEL_INPUTS = {"gold.Dim_Operator": "operator_versions", "gold.Dim_Well": "well_versions",
                "gold.Dim_LicenceStatus": "licence_statuses", "gold.Dim_WellType": "well_types",
                "gold.Fact_OilPrice": "oil_prices"}

MARKET_TREND_VIEW = """
CREATE OR REPLACE VIEW {gold}.vw_WellMarketTrend AS
WITH known AS (
    SELECT rtrim(OperatorCode) AS code, min(OperatorCode) AS OperatorCode
    FROM {gold}.Dim_Operator WHERE Is_Current GROUP BY 1
), daily AS (
    SELECT SnapshotDate, rtrim(OperatorCode) AS code, count(DISTINCT WellID) AS TotalWells,
           CAST(sum(WellTotalDepth) AS DOUBLE) AS depth, count(WellTotalDepth) AS measured
    FROM {gold}.Fact_WellSnapshot
    WHERE rtrim(OperatorCode) IN (SELECT code FROM known)
    GROUP BY 1, 2
    UNION ALL
    SELECT SnapshotDate, NULL, count(DISTINCT WellID), CAST(sum(WellTotalDepth) AS DOUBLE), count(WellTotalDepth)
    FROM {gold}.Fact_WellSnapshot s
    WHERE NOT EXISTS (SELECT 1 FROM known WHERE known.code = rtrim(s.OperatorCode))
    GROUP BY 1
)
SELECT SnapshotDate, OilPrice_USD AS LatestOilPrice_USD, OperatorCode, TotalWells,
       depth / nullif(measured, 0) AS AvgWellDepth
FROM daily LEFT JOIN known USING (code) LEFT JOIN {gold}.Fact_OilPrice ON PriceDate = SnapshotDate
"""


def create_model(spark: SparkSession, data_dir: str, root: str | None = None, prefix: str = "") -> DataFrame:
    """Create the namespaces if absent, recreate the eight empty tables and the trend view.

    Returns one row per created object with its column count, and for gold tables
    with a stored initial state whether that input's columns and types match.
    """
    root = root or fresh_dir(spark, "create_model")
    staging, gold = f"{prefix}staging", f"{prefix}gold"
    create_namespace(spark, staging, f"{root}/staging")
    create_namespace(spark, gold, f"{root}/gold")
    rows = []
    for name, (schema, folder) in MODEL_TABLES.items():
        ns, table = name.split(".")
        full = f"{prefix}{ns}.{table}"
        recreate_empty_table(spark, full, schema, f"{root}/{folder}")
        matches = None
        if name in MODEL_INPUTS:
            stored = spark.read.parquet(f"{data_dir.rstrip('/')}/{MODEL_INPUTS[name]}.parquet").schema
            matches = [(f.name, f.dataType) for f in stored.fields] == [(f.name, f.dataType) for f in schema.fields]
        rows.append((full, "table", len(schema.fields), spark.table(full).count(), matches))
    spark.sql(MARKET_TREND_VIEW.format(gold=gold))
    view = f"{gold}.vw_WellMarketTrend"
    rows.append((view, "view", len(spark.table(view).columns), spark.table(view).count(), None))
    return spark.createDataFrame(rows, "name string, kind string, columns int, rows bigint, "
                                       "input_schema_matches boolean")


def previous_load(spark: SparkSession, root: str, day: _dt.date) -> _dt.date | None:
    """The latest day before ``day`` whose logged load holds."""
    done = progress.finished_days(spark, f"{root}/_loads")
    return max((d for d, status in done.items() if d < day and status == "applied"), default=None)


def prior_state(spark: SparkSession, data_dir: str, root: str, last: _dt.date | None) -> dict[str, DataFrame]:
    """Gold state after the load of ``last``, else the stored initial tables."""
    if last is None:
        return M.gold_inputs(spark, data_dir)
    dims = {t: sliced(f"{root}/gold", t).state(spark, last) for t in SLICED}
    return dims | {t: spark.read.schema(M.GOLD_SCHEMAS[t]).parquet(gold_path(root, t, last)) for t in M.GOLD_INPUTS if t not in SLICED}


def versions_on(spark: SparkSession, root: str, table: str, as_of: _dt.date | str) -> DataFrame:
    """Versions of ``operators`` or ``wells`` in a loaded warehouse that were valid on ``as_of``.

    Only slices that loads closed after that date are read beside the current one.
    """
    last = previous_load(spark, root, _dt.date.max)
    if last is None:
        raise ValueError(f"no day is loaded below {root}")
    return sliced(f"{root}/gold", table).valid_on(spark, last, M.as_date(as_of))


def export_current(dim: DataFrame, root: str, name: str, day: _dt.date) -> DataFrame:
    """Archive the current rows of a dimension for ``day`` and read them back."""
    current, _ = split_current(dim)
    path = dated_path(f"{root}/archive", name, day)
    replace_folder(current, path)
    return dim.sparkSession.read.schema(dim.schema).parquet(path)


def export_table(df: DataFrame, root: str, name: str, day: _dt.date) -> DataFrame:
    path = dated_path(f"{root}/archive", name, day)
    replace_folder(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def archive_gold(gold: dict[str, DataFrame], root: str, day: _dt.date) -> dict[str, DataFrame]:
    """The six dated exports of a load: current operators and wells, the day's snapshot,
    both lookups and the market-trend view. Expired versions and the price fact are not archived."""
    snap = gold["snapshot"].filter(F.col("SnapshotDate") == date_literal(day))
    exports = {
        "dim_operator": lambda: export_current(gold["operators"], root, "dim_operator", day),
        "dim_well": lambda: export_current(gold["wells"], root, "dim_well", day),
        "fact_well_snapshot": lambda: export_table(snap, root, "fact_well_snapshot", day),
        "dim_licence_status": lambda: export_table(gold["statuses"], root, "dim_licence_status", day),
        "dim_well_type": lambda: export_table(gold["types"], root, "dim_well_type", day),
        "vw_well_market_trend": lambda: export_table(trend(snap, gold["prices"], gold["operators"], day=day),
                                                     root, "vw_well_market_trend", day),
    }
    # The exports are independent small jobs and run side by side.
    return run_all(exports)


def _name(spark: SparkSession, root: str, day: _dt.date, name: str, prefix: str) -> None:
    schema, folder = MODEL_TABLES[name]
    table = folder.split("/")[1]
    if table in SLICED:
        register_view(spark, f"{prefix}{name}", sliced(f"{root}/gold", table).view_sql(day))
    else:
        register_table(spark, f"{prefix}{name}", gold_path(root, table, day), schema)


def publish_gold(spark: SparkSession, root: str, day: _dt.date, prefix: str = "") -> None:
    """Let the catalog's gold tables, where they were created over ``root``, show the load of ``day``."""
    for name in MODEL_TABLES:
        table = f"{prefix}{name}"
        if not name.startswith("gold.") or not spark.catalog.tableExists(table):
            continue
        place = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name IN ('Location', 'View Text')").first()["data_type"]
        if f"{root.rstrip('/')}/gold/" in place:
            _name(spark, root, day, name, prefix)


def name_gold(spark: SparkSession, root: str, day: _dt.date, prefix: str = "") -> None:
    """Name the gold tables as the load of ``day`` left them, and the trend view over them."""
    gold = f"{prefix}gold"
    create_namespace(spark, gold, f"{root}/gold")
    for name in MODEL_TABLES:
        if name.startswith("gold."):
            _name(spark, root, day, name, prefix)
    spark.sql(MARKET_TREND_VIEW.format(gold=gold))


def load_day(spark: SparkSession, data_dir: str, root: str, day: _dt.date, series: str = M.CRUDE_SERIES,
             mode: str = "parent", prefix: str = "", landed: bool = False, following: _dt.date | None = None) -> DataFrame:
    """One full daily load of ``day`` into ``root``; returns (run_date, table_name, row_count, status).

    Days loaded after ``day`` rest on the state that this load replaces. They are logged as
    stale first, so no later load starts from them, and a load reloads stale days before it.
    With ``following`` that day's batch is landed meanwhile; its own load is then told that it is ``landed``.
    """
    log = f"{root}/_loads"
    done = progress.finished_days(spark, log)
    for later in sorted(d for d, status in done.items() if d > day and status == "applied"):
        progress.record(spark, log, later, "stale", f"{day} is loaded again")
    for earlier in sorted(d for d, status in done.items() if d < day and status == "stale"):
        _land(spark, data_dir, root, earlier, series)
        _refresh(spark, data_dir, root, earlier, series, mode)
    if not landed:
        _land(spark, data_dir, root, day, series)

    def refresh() -> DataFrame:
        result = _refresh(spark, data_dir, root, day, series, mode)
        publish_gold(spark, root, day, prefix)
        return result

    ahead = {"following": lambda: _land(spark, data_dir, root, following, series)} if following else {}
    return run_all({"day": refresh} | ahead)["day"]


def load_days(spark: SparkSession, data_dir: str, root: str, days: list[_dt.date], series: str = M.CRUDE_SERIES,
              prefix: str = "") -> DataFrame | None:
    """Load ``days`` in order; returns the last summary.

    What a day lands and cleans doesn't depend on the gold tables, so it is done while the day before refreshes them.
    """
    result = None
    for i, day in enumerate(days):
        result = load_day(spark, data_dir, root, day, series, prefix=prefix, landed=i > 0,
                          following=days[i + 1] if i + 1 < len(days) else None)
    return result


def _land(spark: SparkSession, data_dir: str, root: str, day: _dt.date, series: str) -> None:
    """Land the day's extract and price pages, and write what is cleaned from them."""
    ext = M.extracts(spark, data_dir).filter(F.col("run_date") == date_literal(day))
    pages = M.responses(spark, data_dir).filter(F.col("run_date") == date_literal(day))

    def wells() -> None:
        land_dated(ext.select(*M.BRONZE_WELL_COLUMNS), root, "bronze_well", day)
        clean_day(spark, dated_scan(spark, root, "bronze_well", day, M.BRONZE_WELL_SCHEMA), day, root)

    def prices() -> None:
        land_dated(pages, root, "bronze_price_pages", day)
        series_rows = _landed_prices(spark, root, day).filter(F.col("series_id") == F.lit(series))
        land_dated(series_rows.select(*M.BRONZE_PRICE_FIELDS), root, "bronze_price", day)
        bronze_prices = dated_scan(spark, root, "bronze_price", day, M.BRONZE_PRICE_SCHEMA)
        land_dated(lake_prices(bronze_prices, M.clock(day)), root, "lake_price", day)

    run_all({"wells": wells, "prices": prices})


def _landed_prices(spark: SparkSession, root: str, day: _dt.date) -> DataFrame:
    return flatten_responses(dated_scan(spark, root, "bronze_price_pages", day, RESPONSE_SCHEMA))


def _refresh(spark: SparkSession, data_dir: str, root: str, day: _dt.date, series: str, mode: str) -> DataFrame:
    """Stage the landed day, refresh the gold tables from it, archive them and log the load."""
    now = M.clock(day)
    staged_prices_path = f"{root}/staging/oil_price"
    staged = run_all({
        "wells": lambda: stage_silver(spark, dated_path(root, "silver_well", day), f"{root}/staging/silver_wells"),
        "prices": lambda: replace_folder(latest_observations_of(_landed_prices(spark, root, day), day, series, now), staged_prices_path),
    })["wells"]
    staged_prices = spark.read.schema(M.STAGING_PRICE_SCHEMA).parquet(staged_prices_path)
    last = previous_load(spark, root, day)
    out = refresh_gold(prior_state(spark, data_dir, root, last), staged, staged_prices, day, now, root, mode, last)
    current = {t: sliced(f"{root}/gold", t).current(spark, day) for t in SLICED}
    archive_gold({t: df for t, (df, _) in out.items()} | current, root, day)
    progress.record(spark, f"{root}/_loads", day, "applied", out["prices"][1])
    return summary(spark, out, day)


def daily_load(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
               root: str | None = None, series: str = M.CRUDE_SERIES) -> DataFrame:
    """Land, clean, stage, refresh gold and archive one run date (default the earliest)."""
    root = root or fresh_dir(spark, "daily_load")
    day = M.pick_day(M.extracts(spark, data_dir), run_date, latest=False)
    return load_day(spark, data_dir, root, day, series)


def rerun(spark: SparkSession, data_dir: str, root: str, day: _dt.date,
          series: str = M.CRUDE_SERIES) -> DataFrame:
    """Re-run ``day`` and then every later day already loaded, in order; returns the last summary."""
    done = progress.finished_days(spark, f"{root}/_loads")
    return load_days(spark, data_dir, root, [day] + sorted(d for d in done if d > day), series)


def daily_load_rerun(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                     root: str | None = None, series: str = M.CRUDE_SERIES) -> DataFrame:
    """Load a day (default the earliest) and every later one, then re-run the first.

    The re-run replaces the first day's folders and reloads the later days from the
    re-run state, so the warehouse ends as after one clean run of all days. Returns
    the summary of the last load.
    """
    root = root or fresh_dir(spark, "daily_load_rerun")
    ext = M.extracts(spark, data_dir)
    day = M.pick_day(ext, run_date, latest=False)
    later = [d for d in M.run_dates(ext) if d > day]
    load_days(spark, data_dir, root, [day] + later, series)
    return rerun(spark, data_dir, root, day, series)


def warehouse_catch_up(spark: SparkSession, data_dir: str, root: str | None = None,
                       series: str = M.CRUDE_SERIES, prefix: str = "") -> DataFrame:
    """Load every run date not loaded yet, in order, then report the market trend over all days.

    The gold tables and the trend view, read by name, then show the last day. A stopped run
    resumes at the first unfinished day; with nothing to load, the same rows are returned.
    A price batch that the fact cannot take changes nothing, and its reason is logged.
    """
    root = root or fresh_dir(spark, "warehouse_catch_up")
    days = M.run_dates(M.extracts(spark, data_dir))
    if not days:
        gold = M.gold_inputs(spark, data_dir)
        return trend(spark.createDataFrame([], M.FACT_SNAPSHOT_SCHEMA), gold["prices"], gold["operators"])
    done = progress.finished_days(spark, f"{root}/_loads")
    # A load outdates all later ones, so everything from the first unfinished day on is loaded.
    first = next((i for i, day in enumerate(days) if done.get(day) != "applied"), len(days))
    load_days(spark, data_dir, root, days[first:], series, prefix)
    name_gold(spark, root, days[-1], prefix)
    snapshots = spark.read.schema(M.FACT_SNAPSHOT_SCHEMA).parquet(*[gold_path(root, "snapshot", day) for day in days])
    return trend(snapshots, spark.table(f"{prefix}gold.Fact_OilPrice"), spark.table(f"{prefix}gold.Dim_Operator"))


def gold_archive(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                 root: str | None = None) -> DataFrame:
    """The six dated exports of the stored gold state with day D's snapshot (default the latest day).

    Returns one row per archive with its row count.
    """
    root = root or fresh_dir(spark, "gold_archive")
    silver, day = silver_for_day(spark, data_dir, run_date, latest=True)
    gold = M.gold_inputs(spark, data_dir)
    gold["snapshot"] = reload_snapshot(silver, day, M.clock(day))
    out = None
    for name, df in archive_gold(gold, root, day).items():
        one = df.agg(F.lit(name).alias("archive"), F.count(F.lit(1)).alias("row_count"))
        out = one if out is None else out.unionByName(one)
    return out.select(date_literal(day).alias("run_date"), "archive", "row_count")


def _latest(spark: SparkSession, data_dir: str, run_date) -> _dt.date:
    return M.pick_day(M.extracts(spark, data_dir), run_date, latest=True)


def current_operators_export(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                             root: str | None = None) -> DataFrame:
    """Archive the current operator-licensee rows for day D (default the latest) and read them back."""
    root = root or fresh_dir(spark, "current_operators_export")
    return export_current(M.gold_inputs(spark, data_dir)["operators"], root, "dim_operator",
                          _latest(spark, data_dir, run_date))


def current_wells_export(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                         root: str | None = None) -> DataFrame:
    """Archive the current well rows for day D (default the latest) and read them back."""
    root = root or fresh_dir(spark, "current_wells_export")
    return export_current(M.gold_inputs(spark, data_dir)["wells"], root, "dim_well",
                          _latest(spark, data_dir, run_date))


def snapshot_export(spark: SparkSession, data_dir: str, run_date: _dt.date | str | None = None,
                    root: str | None = None) -> DataFrame:
    """Archive day D's reloaded snapshot (default the latest day) and read it back."""
    root = root or fresh_dir(spark, "snapshot_export")
    silver, day = silver_for_day(spark, data_dir, run_date, latest=True)
    snap = reload_snapshot(silver, day, M.clock(day)).filter(F.col("SnapshotDate") == date_literal(day))
    return export_table(snap, root, "fact_well_snapshot", day)
