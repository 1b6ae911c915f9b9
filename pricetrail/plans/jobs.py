"""Jobs over a folder of survey tables, one per report or pipeline stage.

Each job takes the SparkSession and the folder holding the tables as
`<name>.parquet` (see `pricetrail.sources.tables`) and returns a DataFrame. Jobs that
store tables write them into a fresh folder under the shared checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions.parsing import strip_suffix
from pricetrail.operators import (
    dashboard,
    deliveries,
    dependencies,
    diagnostics,
    estimates,
    graph,
    levels,
    linkage,
    models,
    movements,
    quality,
    reports,
    revisions,
    series,
)
from pricetrail.operators.merge import merge_batches as merge_files
from pricetrail.operators.merge import reload_file
from pricetrail.operators.silver import history_schema, silver_schema, to_silver, typed_observations
from pricetrail.plans import pipeline, upkeep
from pricetrail.plans.warehouse_panels import panel_rows
from pricetrail.profile import BATCH, DEFAULT_BRANDS, DEFAULT_DATE_RANGE, DEFAULT_PRODUCTS, SOURCE_FILE
from pricetrail.sinks.files import overwrite_partitions, overwrite_table
from pricetrail.sinks.warehouse import HISTORY_SCHEMA, STATION_SCHEMA, conform, publish_table, read_warehouse
from pricetrail.sources import tables
from pricetrail.sources.manifest import pending_sources as pending
from pricetrail.sources.zipped import read_zipped
from pricetrail.workspace import run_folder

# ---------------------------------------------------------------- inputs


def raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw survey lines: the file they came from and the 16 text columns."""
    return tables.observations(spark, folder)


def bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows tagged with their batch: the file name without '.csv'."""
    raw = raw_rows(spark, folder)
    return raw.withColumn(BATCH, strip_suffix(F.col(SOURCE_FILE)))


def typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed observations (dates and prices parsed), without partition keys."""
    return typed_observations(raw_rows(spark, folder))


def file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """(batch, header_line) of every landed file."""
    landed = tables.landed_files(spark, folder)
    return landed.select(strip_suffix(F.col("name")).alias(BATCH), "header_line")


def suite(spark: SparkSession, folder: str) -> list[quality.Check]:
    """The check suite of the tables folder, one spec per distinct check."""
    return quality.load_suite(tables.quality_checks(spark, folder))


def history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Price history over all typed rows, computed without storing it."""
    return series.price_history(to_silver(raw_rows(spark, folder)))


def station_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Station table over all typed rows, computed without storing it."""
    return series.station_dimension(to_silver(raw_rows(spark, folder)))


# ---------------------------------------------------------------- silver and gold


def bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Types every raw row and stores silver partitioned by (year, month)."""
    path = f"{run_folder(spark, 'silver')}/silver"
    overwrite_partitions(to_silver(raw_rows(spark, folder)), path)
    return spark.read.schema(silver_schema()).parquet(path)


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the price history (previous price and date per series) by (year, month)."""
    path = f"{run_folder(spark, 'history')}/history"
    overwrite_partitions(history_rows(spark, folder), path)
    return spark.read.schema(history_schema()).parquet(path)


def station_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the station table: each station's newest row, replacing the whole table."""
    path = f"{run_folder(spark, 'stations')}/stations"
    overwrite_table(station_rows(spark, folder), path)
    return spark.read.parquet(path)


def merge_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Silver over all files, each month owned by the file with the highest manifest ordinal."""
    return merge_files(raw_rows(spark, folder), tables.manifest(spark, folder))


RELOAD_FILE = "sh_2020_02.csv"


def partition_reload(spark: SparkSession, folder: str, file_name: str = RELOAD_FILE) -> DataFrame:
    """Re-delivers one file into merged silver, overwriting only the months it touches."""
    path = f"{run_folder(spark, 'reload')}/silver"
    overwrite_partitions(merge_batches(spark, folder), path)
    raw = raw_rows(spark, folder).where(F.col(SOURCE_FILE) == file_name)
    overwrite_partitions(to_silver(raw), path)
    return spark.read.schema(silver_schema()).parquet(path)


def history_delta_refresh(spark: SparkSession, folder: str, file_name: str = RELOAD_FILE) -> DataFrame:
    """Stores history over merged silver, delivers one file again, and updates only the series it changed."""
    base = run_folder(spark, "delta")
    silver, history = f"{base}/silver", f"{base}/history"
    overwrite_partitions(merge_batches(spark, folder), silver)
    overwrite_partitions(series.price_history(spark.read.schema(silver_schema()).parquet(silver)), history)
    raw = raw_rows(spark, folder).where(F.col(SOURCE_FILE) == file_name)
    upkeep.deliver_again(spark, to_silver(raw), silver, history)
    return spark.read.schema(history_schema()).parquet(history)


def published_figure_revisions(spark: SparkSession, folder: str, file_name: str = RELOAD_FILE) -> DataFrame:
    """Dashboard figures that change when one file is delivered again, before and after."""
    path = f"{run_folder(spark, 'revisions')}/silver"
    overwrite_partitions(merge_batches(spark, folder), path)
    before = spark.read.schema(silver_schema()).parquet(path)
    raw = raw_rows(spark, folder).where(F.col(SOURCE_FILE) == file_name)
    return revisions.figure_revisions(before, reload_file(before, to_silver(raw)))


def zip_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the first member of each ZIP delivery, bound by its header."""
    return read_zipped(tables.archives(spark, folder))


def pending_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries whose file has not landed, with the format of each."""
    return pending(tables.manifest(spark, folder), tables.landed_files(spark, folder))


def publish_history_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the history in the warehouse column order, replacing the table."""
    path = f"{run_folder(spark, 'warehouse')}/price_history"
    publish_table(conform(history_rows(spark, folder), HISTORY_SCHEMA), path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def publish_stations_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the station table to the warehouse, replacing it."""
    path = f"{run_folder(spark, 'warehouse')}/stations"
    publish_table(conform(station_rows(spark, folder), STATION_SCHEMA), path)
    return spark.read.schema(STATION_SCHEMA).parquet(path)


# ---------------------------------------------------------------- quality


def validate_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All checks of the suite on every file, in one pass over the raw rows."""
    return quality.validate(bronze_rows(spark, folder), suite(spark, folder), file_headers(spark, folder))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: checks run, passed and failed, and overall success."""
    return quality.summarize(validate_batches(spark, folder))


def validation_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Appends this run's results to a results store and returns the store."""
    store = store or f"{run_folder(spark, 'validation')}/results"
    quality.record(validate_batches(spark, folder), store)
    return spark.read.parquet(store)


def set_check_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and set-checked column, each value outside the allowed set."""
    return quality.set_offenders(bronze_rows(spark, folder), suite(spark, folder))


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stores clean rows typed to silver and failing rows with their reasons."""
    base = run_folder(spark, "quarantine")
    clean, quarantined = quality.split_quarantine(raw_rows(spark, folder), suite(spark, folder))
    overwrite_partitions(to_silver(clean), f"{base}/silver")
    overwrite_table(quarantined.select(*quality.QUARANTINE_COLUMNS), f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def batch_month_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, the months its rows touch (what loading it overwrites)."""
    return diagnostics.batch_month_footprint(to_silver(raw_rows(spark, folder), keep=[SOURCE_FILE]))


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, how many lines repeat another line exactly."""
    return diagnostics.duplicate_rows_report(raw_rows(spark, folder))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and month, rows dated outside the file's half-year."""
    return diagnostics.late_rows_report(to_silver(raw_rows(spark, folder), keep=[SOURCE_FILE]))


def unparseable_values_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and typed column, present values that do not parse."""
    return diagnostics.unparseable_values_report(raw_rows(spark, folder))


def value_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of one state, product, brand or city differing in case, spacing or accents."""
    return diagnostics.value_variants(raw_rows(spark, folder))


def station_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Tax ids written in more than one way once reduced to digits."""
    return diagnostics.station_id_variants(raw_rows(spark, folder))


def same_day_price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """(station, product, day) combinations with two or more prices."""
    return diagnostics.same_day_price_conflicts(typed_rows(spark, folder))


def product_availability_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Share of a state's stations that sell each product."""
    return diagnostics.product_availability_by_state(raw_rows(spark, folder))


def stale_stations(spark: SparkSession, folder: str, max_days: int = 90) -> DataFrame:
    """Stations unseen for more than `max_days` before the newest survey date."""
    return diagnostics.stale_stations(typed_rows(spark, folder), max_days)


def multi_outlet_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Tax ids reported at two or more addresses."""
    return diagnostics.multi_outlet_tax_ids(raw_rows(spark, folder))


# ---------------------------------------------------------------- dashboard


def stations_by_brand_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stations per year and brand, for the dashboard's brands."""
    return dashboard.stations_by_brand_year(typed_rows(spark, folder))


def stations_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stations per state in the station table."""
    return dashboard.stations_by_state(station_rows(spark, folder))


def stations_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stations per current brand, for the dashboard's brands."""
    return dashboard.stations_by_brand(station_rows(spark, folder))


def state_brand_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, stations of each of the three panel brands."""
    return dashboard.state_brand_matrix(station_rows(spark, folder))


def weekly_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """National mean sale price per week and product, for the dashboard's products."""
    return dashboard.weekly_avg_price(typed_rows(spark, folder))


def distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every product value seen, for the product filter."""
    return dashboard.distinct_values(raw_rows(spark, folder), "product")


def distinct_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Every brand value seen, for the brand filter."""
    return dashboard.distinct_values(raw_rows(spark, folder), "brand")


def weekly_avg_price_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean price per product within the dashboard's date range."""
    return dashboard.weekly_avg_price_in_range(typed_rows(spark, folder))


def latest_weekly_price(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the newest weekly mean price."""
    return dashboard.latest_weekly_price(weekly_avg_price(spark, folder))


def latest_brand_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand, the station count of its most recent year."""
    return dashboard.latest_brand_count(stations_by_brand_year(spark, folder))


def brand_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each selected brand's share of the selected brands' stations."""
    return dashboard.brand_share(stations_by_brand(spark, folder))


def state_brand_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, each panel brand's share of the three-brand total."""
    return dashboard.state_brand_share(state_brand_matrix(spark, folder))


# ---------------------------------------------------------------- analytics


def weekly_avg_price_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price, observations and stations per week, state and product."""
    return reports.weekly_avg_price_by_state(typed_rows(spark, folder))


def monthly_price_stats_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Count, extremes and mean price per month, region and product."""
    return reports.monthly_price_stats_by_region(typed_rows(spark, folder))


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Observations whose price differs from the series' previous one."""
    return reports.price_change_events(history_rows(spark, folder))


def collection_gap_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Days between consecutive collections, counted in buckets per product."""
    return reports.collection_gap_distribution(history_rows(spark, folder))


def brand_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Dates when stations changed the brand they display."""
    return series.brand_switches(typed_rows(spark, folder))


def brand_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Brand changes counted per year and (from, to) pair."""
    return reports.brand_transition_matrix(brand_switches(spark, folder))


def stations_active_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stations and observations per month and state."""
    return reports.stations_active_by_month(typed_rows(spark, folder))


def station_entries_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Stations first and last surveyed in each half-year."""
    return reports.station_entries_exits(typed_rows(spark, folder))


def latest_price_per_station_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's latest price per product."""
    return reports.latest_price_per_station_product(typed_rows(spark, folder))


def weekly_retail_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gap between sale and purchase price per week and product."""
    return reports.weekly_retail_margin(typed_rows(spark, folder))


def weekly_price_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Count, extremes, mean, deviation and median price per week and product."""
    return reports.weekly_price_dispersion(typed_rows(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Observations far from the median of their week, state and product."""
    return reports.price_outliers(typed_rows(spark, folder))


def ethanol_gasoline_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Per week and state, the ethanol-to-gasoline price ratio."""
    return reports.ethanol_gasoline_parity(typed_rows(spark, folder))


def state_price_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """States ranked by mean price per month and product."""
    return reports.state_price_ranking(typed_rows(spark, folder))


def cheapest_stations_latest_week(spark: SparkSession, folder: str) -> DataFrame:
    """The three cheapest stations per state and product in the newest week."""
    return reports.cheapest_stations_latest_week(typed_rows(spark, folder))


def weekly_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean price per product as an index of its first week."""
    return reports.weekly_price_index(typed_rows(spark, folder))


def yoy_price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean price per product against the same month a year earlier."""
    return reports.yoy_price_change(typed_rows(spark, folder))


def brand_price_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly brand prices against unbranded stations of the same state."""
    return reports.brand_price_premium(typed_rows(spark, folder))


def station_premium_vs_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's monthly price relative to its state's mean."""
    return reports.station_premium_vs_state(typed_rows(spark, folder))


def rolling_4_week_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per product over each week and the three before it."""
    return reports.rolling_4_week_avg_price(typed_rows(spark, folder))


def state_price_spread_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of state mean prices per week and product."""
    return reports.state_price_spread_weekly(typed_rows(spark, folder))


# ---------------------------------------------------------------- estimates and models


def approx_stations_by_brand_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct stations per year and brand."""
    return estimates.approx_stations_by_brand_year(typed_rows(spark, folder))


def approx_distinct_stations_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct stations per month and state."""
    return estimates.approx_distinct_stations_by_state_month(typed_rows(spark, folder))


def approx_weekly_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimates of the 10th, 50th and 90th price percentiles per week."""
    return estimates.approx_weekly_price_quantiles(typed_rows(spark, folder))


def audit_sample(spark: SparkSession, folder: str, k: int = 20, seed: int = 7) -> DataFrame:
    """A seeded random sample of up to `k` raw rows per state and product."""
    return estimates.audit_sample(raw_rows(spark, folder), k, seed)


def outlet_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Tax ids grouped into outlets through shared addresses, transitively."""
    return graph.outlet_clusters(raw_rows(spark, folder))


def station_price_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Stations tiered as discount, average or premium per product."""
    return models.station_price_clusters(typed_rows(spark, folder))


def weekly_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of the national weekly mean price per product."""
    return models.weekly_price_forecast(typed_rows(spark, folder))


def price_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every observation; the history is stored once and read by every pass."""
    path = f"{run_folder(spark, 'anomaly')}/history"
    overwrite_partitions(history_rows(spark, folder), path)
    return models.price_anomaly_scores(spark.read.schema(history_schema()).parquet(path))


def purchase_price_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates of missing purchase prices from similar observations."""
    return models.purchase_price_imputation(typed_rows(spark, folder))


# ---------------------------------------------------------------- whole runs


def _refresh(spark: SparkSession, folder: str, base: str) -> tuple[pipeline.Layout, pipeline.Warehouse]:
    layout, warehouse = pipeline.Layout(base), pipeline.Warehouse(path=f"{base}/warehouse")
    bronze = bronze_rows(spark, folder).drop(SOURCE_FILE).unionByName(zip_csv_scan(spark, folder))
    headers = file_headers(spark, folder)
    manifest = tables.manifest(spark, folder)
    pipeline.run(spark, bronze, manifest, suite(spark, folder), layout, warehouse, headers=headers, batches=headers.select(BATCH))
    return layout, warehouse


def full_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Validates every landed file (archives included), builds silver and gold once,
    publishes both warehouse tables, and returns the published history."""
    _, warehouse = _refresh(spark, folder, run_folder(spark, "refresh"))
    return warehouse.read(spark, warehouse.history_table, HISTORY_SCHEMA)


def file_withdrawal(spark: SparkSession, folder: str, file_name: str = RELOAD_FILE) -> DataFrame:
    """Runs the whole batch, withdraws one faulty file from every table, and returns the published history."""
    layout, warehouse = _refresh(spark, folder, run_folder(spark, "withdrawal"))
    batch = file_name.removesuffix(".csv")
    upkeep.withdraw_file(spark, batch, tables.manifest(spark, folder), layout, warehouse)
    return warehouse.read(spark, warehouse.history_table, HISTORY_SCHEMA)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputes and stores every dashboard panel and filter list from the gold tables."""
    from pricetrail.plans import dashboard as panels

    base = run_folder(spark, "dashboard")
    overwrite_partitions(to_silver(raw_rows(spark, folder)), f"{base}/silver")
    silver = spark.read.schema(silver_schema()).parquet(f"{base}/silver")
    overwrite_table(series.station_dimension(silver), f"{base}/stations")
    stations = spark.read.parquet(f"{base}/stations")
    return panels.refresh(spark, silver, stations, f"{base}/panels")


def panel_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean prices as a chart reads them: a row per week in order, a column per product."""
    return dashboard.series_pivot(weekly_avg_price(spark, folder), "time", "product", "avg_price", DEFAULT_PRODUCTS)


def brand_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Surveyed stations as a chart reads them: a row per year in order, a column per brand."""
    return dashboard.series_pivot(stations_by_brand_year(spark, folder), "time", "brand", "stations", DEFAULT_BRANDS)


def warehouse_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes both warehouse tables, opens them to SQL, and answers the dashboard's statements."""
    read_warehouse(spark, publish_history_warehouse(spark, folder), publish_stations_warehouse(spark, folder))
    return panel_rows(spark)


# ---------------------------------------------------------------- deliveries


def all_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of every delivery, plain or archived, with their file and batch."""
    zipped = read_zipped(tables.archives(spark, folder), file_col=SOURCE_FILE)
    return bronze_rows(spark, folder).unionByName(zipped)


def file_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Value counts of every column per delivered file, compared with the file before."""
    return deliveries.file_column_profile(all_deliveries(spark, folder))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where the rows of each delivered file went: into silver, or lost to another file's month."""
    names = tables.archives(spark, folder).select("name").distinct()
    return deliveries.load_reconciliation(all_deliveries(spark, folder), tables.manifest(spark, folder), names)


def standardized_observations(spark: SparkSession, folder: str) -> DataFrame:
    """All deliveries with one spelling per value, readable dates and no repeated lines."""
    return deliveries.standardized_observations(all_deliveries(spark, folder))


# ---------------------------------------------------------------- further reports


def brand_share_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each brand in the stations surveyed per state and month."""
    return reports.brand_share_by_state_month(typed_rows(spark, folder))


def cost_pass_through(spark: SparkSession, folder: str) -> DataFrame:
    """How much of a rise or cut in purchase cost reaches the sale price."""
    return reports.cost_pass_through(typed_rows(spark, folder))


def coordinated_pricing_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Cities and products whose stations' prices move suspiciously together."""
    return reports.coordinated_pricing_screen(typed_rows(spark, folder))


def station_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each station's name, address and brand, with its period of validity."""
    return series.station_versions(typed_rows(spark, folder))


def merged_station_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price history in which the tax ids of one outlet are one station."""
    return series.merged_station_history(to_silver(raw_rows(spark, folder)), outlet_clusters(spark, folder))


def price_change_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Share of observations with a price change per month, state and product."""
    return reports.price_change_frequency(history_rows(spark, folder))


def weekly_avg_price_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean price per region and product."""
    return reports.weekly_avg_price_by_region(typed_rows(spark, folder))


def city_price_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Cities ranked by mean price per month, state and product."""
    return reports.city_price_ranking(typed_rows(spark, folder))


def station_price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how much each station's price moves per month."""
    return reports.station_price_volatility(history_rows(spark, folder))


def observations_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_DATE_RANGE[0]) -> DataFrame:
    """All observations under the attributes that their stations had on one day."""
    return series.observations_as_of(typed_rows(spark, folder), as_of)


def stations_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Stores one sketch per state and month, and answers every range of months from them."""
    path = f"{run_folder(spark, 'periods')}/station_summaries"
    overwrite_table(estimates.station_summaries(typed_rows(spark, folder)), path)
    return estimates.stations_in_periods(spark.read.parquet(path))


def station_record_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of station records that mean one outlet although their spelling differs."""
    return linkage.linked_stations(station_rows(spark, folder))


def price_regime_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of weeks in which a state's price level stayed about the same."""
    return levels.price_regime_changes(typed_rows(spark, folder))


def price_spell_survival(spark: SparkSession, folder: str) -> DataFrame:
    """How long prices stay unchanged, unfinished spells counted."""
    return movements.price_spell_survival(typed_rows(spark, folder))


def column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the columns that nearly determine others, and returns the values that break the rule."""
    found, broken = dependencies.nearly_determined(raw_rows(spark, folder))
    overwrite_table(found, f"{run_folder(spark, 'dependencies')}/dependencies")
    return broken


def price_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """The regular interval at which each city's prices rise and fall."""
    return levels.price_cycles(typed_rows(spark, folder))


def local_rivals(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's price against those of its nearest competitors."""
    return movements.local_rivals(typed_rows(spark, folder), station_rows(spark, folder))


def price_change_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly changes of the mean price, split into price changes and changes of the sample."""
    return movements.price_change_decomposition(typed_rows(spark, folder))
