"""Price analytics over typed observations and the price history.

Every report aggregates first (with map-side partial aggregation), and any window or
join runs on the aggregated rows, whose size is bounded by calendar x value sets, not
by the number of observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.calendar import half_year, week_start
from pricetrail.functions.stats import combined_mean, exact_difference, exact_mean, mean_parts
from pricetrail.functions.text import normalize_spelling
from pricetrail.profile import ETHANOL, ETHANOL_PARITY, GASOLINE, PRODUCTS, STATES, UNBRANDED
from pricetrail.workspace import join_groups



def _day() -> F.Column:
    return F.col("collected_on")


def _price() -> F.Column:
    return F.col("sale_price")


def _dated(typed: DataFrame) -> DataFrame:
    return typed.where(_day().isNotNull())


def _priced(typed: DataFrame) -> DataFrame:
    return typed.where(_day().isNotNull() & _price().isNotNull())


def _valid_codes(df: DataFrame) -> DataFrame:
    return df.where(F.col("state").isin(*STATES) & F.col("product").isin(*PRODUCTS))


def weekly_avg_price_by_state(typed: DataFrame) -> DataFrame:
    return _dated(typed).groupBy(week_start(_day()).alias("week"), "state", "product").agg(
        F.count(F.lit(1)).alias("observations"),
        exact_mean(_price()).alias("avg_price"),
        F.count_distinct("station_id").alias("stations"),
    )


def monthly_price_stats_by_region(typed: DataFrame) -> DataFrame:
    return _priced(typed).groupBy(F.year(_day()).alias("year"), F.month(_day()).alias("month"), "region", "product").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(_price()).alias("min_price"),
        F.max(_price()).alias("max_price"),
        exact_mean(_price()).alias("avg_price"),
    )


def price_change_events(history: DataFrame) -> DataFrame:
    """History rows whose price differs from the previous one in the series."""
    prev = F.col("prev_sale_price")
    changed = history.where(_price().isNotNull() & prev.isNotNull() & (_price() != prev))
    change = _price() - prev
    return changed.select(
        "station_id",
        "product",
        "collected_on",
        "prev_collected_on",
        "prev_sale_price",
        "sale_price",
        change.alias("change"),
        F.try_divide(100.0 * change, prev).alias("change_pct"),
    )


# Buckets of days between consecutive collections: (label, lowest, highest).
GAP_BUCKETS = (("0", 0, 0), ("1-7", 1, 7), ("8-14", 8, 14), ("15-30", 15, 30), ("31-90", 31, 90))
LONG_GAP = ">90"


def gap_bucket(days: F.Column) -> F.Column:
    out = None
    for label, low, high in GAP_BUCKETS:
        out = (F.when if out is None else out.when)(days.between(low, high), F.lit(label))
    return out.when(days > 90, F.lit(LONG_GAP))


def collection_gap_distribution(history: DataFrame) -> DataFrame:
    gaps = history.where(F.col("days_since_prev").isNotNull())
    return gaps.groupBy("product", gap_bucket(F.col("days_since_prev")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("gaps")
    )


def stations_active_by_month(typed: DataFrame) -> DataFrame:
    return _dated(typed).groupBy(F.year(_day()).alias("year"), F.month(_day()).alias("month"), "state").agg(
        F.count_distinct("station_id").alias("stations"), F.count(F.lit(1)).alias("observations")
    )


def station_entries_exits(typed: DataFrame) -> DataFrame:
    """Per half-year: stations first surveyed in it and stations last surveyed in it."""
    rows = typed.where(F.col("station_id").isNotNull() & _day().isNotNull())
    spans = rows.groupBy("station_id").agg(F.min(_day()).alias("first_seen"), F.max(_day()).alias("last_seen"))
    entries = spans.groupBy(half_year(F.col("first_seen")).alias("half_year")).agg(F.count(F.lit(1)).alias("entries"))
    exits = spans.groupBy(half_year(F.col("last_seen")).alias("half_year")).agg(F.count(F.lit(1)).alias("exits"))
    halves = rows.select(half_year(_day()).alias("half_year")).distinct()
    out = halves.join(entries, "half_year", "left").join(exits, "half_year", "left")
    return out.select(
        "half_year",
        F.coalesce("entries", F.lit(0)).alias("entries"),
        F.coalesce("exits", F.lit(0)).alias("exits"),
    )


def latest_price_per_station_product(typed: DataFrame) -> DataFrame:
    """Per (station, product): its latest day, the mean price that day and the row count."""
    rows = typed.where(
        F.col("station_id").isNotNull() & F.col("product").isNotNull() & _day().isNotNull() & _price().isNotNull()
    )
    days = rows.groupBy("station_id", "product", "collected_on").agg(
        exact_mean(_price()).alias("avg_price"), F.count(F.lit(1)).alias("n")
    )
    return days.groupBy("station_id", "product").agg(
        F.max("collected_on").alias("latest_on"),
        F.max_by(F.struct("avg_price", "n"), "collected_on").alias("_day"),
    ).select("station_id", "product", "latest_on", F.col("_day.avg_price").alias("latest_price"),
             F.col("_day.n").alias("rows_on_day"))


def weekly_retail_margin(typed: DataFrame) -> DataFrame:
    purchase = F.col("purchase_price")
    rows = _priced(typed).where(purchase.isNotNull())
    margin = _price() - purchase
    return rows.groupBy(week_start(_day()).alias("week"), "product").agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean(exact_difference(_price(), purchase)).alias("avg_margin"),
        F.avg(F.when(_price() != 0, 100.0 * margin / _price())).alias("avg_margin_pct"),
    )


def weekly_price_dispersion(typed: DataFrame) -> DataFrame:
    """Count, extremes, mean, sample deviation and exact median per (week, product)."""
    return _priced(typed).groupBy(week_start(_day()).alias("week"), "product").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(_price()).alias("min_price"),
        F.max(_price()).alias("max_price"),
        exact_mean(_price()).alias("avg_price"),
        F.stddev_samp(_price()).alias("stddev_price"),
        F.median(_price()).alias("median_price"),
    )


# Maximum number of (week, state, product) groups broadcast to flag outliers.
MAX_BROADCAST_GROUPS = 1_000_000


def price_outliers(typed: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Rows priced below `low` or above `high` times their (week, state, product) median."""
    rows = _priced(typed).withColumn("week", week_start(_day()))
    keys = ["week", "state", "product"]
    medians = rows.groupBy(*keys).agg(F.median(_price()).alias("group_median"))
    joined = join_groups(rows, medians, keys, "inner", MAX_BROADCAST_GROUPS)
    ratio = _price() / F.col("group_median")
    flagged = joined.where((F.col("group_median") > 0) & ((ratio < low) | (ratio > high)))
    return flagged.select("station_id", "state", "product", "collected_on", "sale_price", "group_median",
                          ratio.alias("ratio"))


def ethanol_gasoline_parity(typed: DataFrame, parity: float = ETHANOL_PARITY) -> DataFrame:
    rows = _priced(typed).where(F.col("product").isin(ETHANOL, GASOLINE))
    product = F.col("product")
    agg = rows.groupBy(week_start(_day()).alias("week"), "state").agg(
        exact_mean(F.when(product == ETHANOL, _price())).alias("ethanol_avg"),
        exact_mean(F.when(product == GASOLINE, _price())).alias("gasoline_avg"),
        F.count_if(product == ETHANOL).alias("_ethanol"),
        F.count_if(product == GASOLINE).alias("_gasoline"),
    )
    both = agg.where((F.col("_ethanol") > 0) & (F.col("_gasoline") > 0))
    ratio = F.try_divide(F.col("ethanol_avg"), F.col("gasoline_avg"))
    return both.select("week", "state", "ethanol_avg", "gasoline_avg", ratio.alias("ratio"),
                       (ratio <= parity).alias("ethanol_pays"))


def state_price_ranking(typed: DataFrame) -> DataFrame:
    """Dense rank of states by mean price, most expensive first, per (year, month, product)."""
    rows = _valid_codes(_priced(typed))
    agg = rows.groupBy(F.year(_day()).alias("year"), F.month(_day()).alias("month"), "product", "state").agg(
        exact_mean(_price()).alias("avg_price")
    )
    order = Window.partitionBy("year", "month", "product").orderBy(F.col("avg_price").desc())
    return agg.withColumn("price_rank", F.dense_rank().over(order))


def cheapest_stations_latest_week(typed: DataFrame, top: int = 3) -> DataFrame:
    """The `top` cheapest stations per (state, product) in the newest surveyed week."""
    rows = typed.where(F.col("station_id").isNotNull() & _day().isNotNull() & _price().isNotNull())
    latest_week = week_start(rows.select(F.max(_day())).scalar())
    # A range on the raw date keeps the predicate pushable to the scan.
    week_rows = rows.where((_day() >= latest_week) & (_day() < F.date_add(latest_week, 7)))
    agg = week_rows.groupBy("state", "product", "station_id").agg(exact_mean(_price()).alias("avg_price"))
    order = Window.partitionBy("state", "product").orderBy(F.col("avg_price").asc(), F.col("station_id").asc())
    ranked = agg.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top)
    return ranked.select(latest_week.alias("week"), "state", "product", "position", "station_id", "avg_price")


def weekly_price_index(typed: DataFrame) -> DataFrame:
    """Weekly mean price per product as an index, 100 at the product's first week."""
    rows = _priced(typed).where(F.col("product").isin(*PRODUCTS))
    weekly = rows.groupBy(week_start(_day()).alias("week"), "product").agg(exact_mean(_price()).alias("avg_price"))
    first = Window.partitionBy("product").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = F.first("avg_price").over(first)
    return weekly.withColumn("index", F.try_divide(100.0 * F.col("avg_price"), base))


def yoy_price_change(typed: DataFrame) -> DataFrame:
    """Monthly mean price per product against the same month one year earlier."""
    monthly = _priced(typed).groupBy("product", F.year(_day()).alias("year"), F.month(_day()).alias("month")).agg(
        exact_mean(_price()).alias("avg_price")
    )
    year_before = Window.partitionBy("product", "month").orderBy("year").rangeBetween(-1, -1)
    prev = F.first("avg_price").over(year_before)
    change = F.when(prev != 0, 100.0 * (F.col("avg_price") / prev - 1))
    return monthly.withColumn("prev_year_avg", prev).withColumn("change_pct", change)


def brand_price_premium(typed: DataFrame, unbranded: str = UNBRANDED) -> DataFrame:
    """Monthly mean price per brand against unbranded stations of the same state."""
    rows = _priced(typed).where(F.col("brand").isNotNull() & F.col("state").isNotNull())
    keys = [F.year(_day()).alias("year"), F.month(_day()).alias("month"), "state", "product"]
    agg = rows.groupBy(*keys, "brand").agg(exact_mean(_price()).alias("avg_price"))
    market = Window.partitionBy("year", "month", "state", "product")
    with_base = agg.withColumn("branca_avg", F.max(F.when(F.col("brand") == unbranded, F.col("avg_price"))).over(market))
    out = with_base.where(F.col("brand") != unbranded)
    return out.withColumn("premium", F.col("avg_price") - F.col("branca_avg"))


def station_premium_vs_state(typed: DataFrame) -> DataFrame:
    """Each station's monthly mean price per product relative to its state's mean."""
    rows = _priced(typed).where(F.col("station_id").isNotNull())
    keys = [F.year(_day()).alias("year"), F.month(_day()).alias("month"), "state", "product"]
    per_station = rows.groupBy(*keys, "station_id").agg(mean_parts(_price()).alias("_parts"))
    market = Window.partitionBy("year", "month", "state", "product")
    out = per_station.withColumns({"station_avg": combined_mean("_parts"), "state_avg": combined_mean("_parts", market)})
    premium = F.when(F.col("state_avg") != 0, 100.0 * (F.col("station_avg") / F.col("state_avg") - 1))
    return out.withColumn("premium_pct", premium).drop("_parts")


def rolling_4_week_avg_price(typed: DataFrame, weeks: int = 4) -> DataFrame:
    """Mean price over each week and the `weeks - 1` calendar weeks before it."""
    rows = _priced(typed).where(F.col("product").isin(*PRODUCTS))
    weekly = rows.groupBy(week_start(_day()).alias("week"), "product").agg(mean_parts(_price()).alias("_parts"))
    span = Window.partitionBy("product").orderBy(F.unix_date("week")).rangeBetween(-7 * (weeks - 1), 0)
    return weekly.select(
        "week",
        "product",
        F.sum("_parts.n").over(span).alias("rows"),
        combined_mean("_parts", span).alias("rolling_avg"),
    )


def brand_transition_matrix(switches: DataFrame) -> DataFrame:
    return switches.groupBy(F.year("changed_on").alias("year"), "from_brand", "to_brand").agg(
        F.count(F.lit(1)).alias("switches"), F.count_distinct("station_id").alias("stations")
    )


def state_price_spread_weekly(typed: DataFrame) -> DataFrame:
    """Per (week, product): number of states, lowest and highest state mean, and their CV."""
    rows = _valid_codes(_priced(typed))
    per_state = rows.groupBy(week_start(_day()).alias("week"), "product", "state").agg(
        exact_mean(_price()).alias("state_avg")
    )
    return per_state.groupBy("week", "product").agg(
        F.count(F.lit(1)).alias("states"),
        F.min("state_avg").alias("min_state_avg"),
        F.max("state_avg").alias("max_state_avg"),
        F.try_divide(F.stddev_pop("state_avg"), F.avg("state_avg")).alias("cv"),
    )



def price_change_frequency(history: DataFrame) -> DataFrame:
    """How often stations change their price, per (year, month, state, product).

    Over history rows whose price and previous price are both known: `observations`
    such rows, `changes` those whose price differs from the previous one, and
    `change_share` = changes / observations.
    """
    prev = F.col("prev_sale_price")
    rows = history.where(_day().isNotNull() & _price().isNotNull() & prev.isNotNull())
    agg = rows.groupBy(F.year(_day()).alias("year"), F.month(_day()).alias("month"), "state", "product").agg(
        F.count(F.lit(1)).alias("observations"), F.count_if(_price() != prev).alias("changes")
    )
    return agg.withColumn("change_share", F.col("changes") / F.col("observations"))


def weekly_avg_price_by_region(typed: DataFrame, products=None) -> DataFrame:
    """Mean sale price per (Monday week, region, product) for the chosen products."""
    from pricetrail.profile import DEFAULT_PRODUCTS

    chosen = _dated(typed).where(F.col("product").isin(*(products or DEFAULT_PRODUCTS)))
    return chosen.groupBy(week_start(_day()).alias("week"), "region", "product").agg(
        F.count(F.lit(1)).alias("observations"), exact_mean(_price()).alias("avg_price")
    )


def city_price_ranking(typed: DataFrame) -> DataFrame:
    """Cities ranked by mean price per (year, month, state, product), most expensive first.

    Spellings of a city that differ only in case, spacing or accents count as one city,
    named by its normalized spelling. Only valid state codes and products are ranked.
    """
    from pricetrail.functions.text import normalize_spelling

    rows = _valid_codes(_priced(typed)).where(F.col("city").isNotNull())
    agg = rows.groupBy(
        F.year(_day()).alias("year"), F.month(_day()).alias("month"), "state", "product",
        normalize_spelling(F.col("city")).alias("city"),
    ).agg(F.count(F.lit(1)).alias("observations"), exact_mean(_price()).alias("avg_price"))
    order = Window.partitionBy("year", "month", "state", "product").orderBy(F.col("avg_price").desc())
    return agg.withColumn("price_rank", F.dense_rank().over(order))


def station_price_volatility(history: DataFrame) -> DataFrame:
    """How often and how much each station's price moves, per (station, product, month).

    Over history rows with a known price and previous price: `observations` such rows,
    `changes` those with a different price, `mean_abs_change_pct` and
    `max_abs_change_pct` the mean and largest absolute percentage move (rows whose
    previous price is 0 have no percentage and are left out of both).
    """
    prev = F.col("prev_sale_price")
    rows = history.where(F.col("station_id").isNotNull() & _day().isNotNull() & _price().isNotNull() & prev.isNotNull())
    move = F.abs(F.try_divide(100.0 * (_price() - prev), prev))
    return rows.groupBy(
        "station_id", "product", F.year(_day()).alias("year"), F.month(_day()).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(_price() != prev).alias("changes"),
        F.avg(move).alias("mean_abs_change_pct"),
        F.max(move).alias("max_abs_change_pct"),
    )


def brand_share_by_state_month(typed: DataFrame) -> DataFrame:
    """Share of each brand in the stations surveyed per state and month.

    A station seen with two brands counts under both, but once in the state's total. Brand
    counts and totals come from one scan; the window covers their results only.
    """
    rows = _dated(typed).select(F.year(_day()).alias("year"), F.month(_day()).alias("month"), "state", "brand", "station_id")
    keys = ["year", "month", "state"]
    counted = rows.groupingSets([[*keys, "brand"], keys], *keys, "brand").agg(
        F.grouping("brand").alias("_total"), F.count_distinct("station_id").alias("stations")
    )
    total = F.max(F.when(F.col("_total") == 1, F.col("stations"))).over(Window.partitionBy(*keys))
    shares = counted.withColumn("state_stations", total).where("_total = 0").drop("_total")
    return shares.withColumn("share_pct", F.try_divide(100.0 * F.col("stations"), F.col("state_stations")))


# Cost changes below this are rounding noise.
LEAST_CHANGE = 0.000001


def cost_pass_through(typed: DataFrame) -> DataFrame:
    """How much of a change in purchase cost reaches the sale price, per product and direction.

    Each station's daily mean price and cost are compared with its preceding day that has
    both. pass_through is the slope of price changes on cost changes through the origin:
    1 when stations pass on the whole change, 0 when they pass on nothing.
    """
    cost = F.col("purchase_price")
    rows = _priced(typed).where(cost.isNotNull() & F.col("station_id").isNotNull() & F.col("product").isNotNull())
    daily = rows.groupBy("station_id", "product", "collected_on").agg(
        exact_mean(_price()).alias("_price"), exact_mean(cost).alias("_cost")
    )
    before = Window.partitionBy("station_id", "product").orderBy("collected_on")
    changes = daily.select(
        "product",
        (F.col("_price") - F.lag("_price").over(before)).alias("_price_change"),
        (F.col("_cost") - F.lag("_cost").over(before)).alias("_cost_change"),
    ).where(F.abs("_cost_change") >= LEAST_CHANGE)
    direction = F.when(F.col("_cost_change") > 0, "up").otherwise("down")
    slope = F.sum(F.col("_price_change") * F.col("_cost_change")) / F.sum(F.col("_cost_change") ** 2)
    return changes.groupBy("product", direction.alias("direction")).agg(
        F.count(F.lit(1)).alias("changes"), slope.alias("pass_through")
    )


def coordinated_pricing_screen(
    typed: DataFrame, min_stations: int = 3, min_weeks: int = 8, min_correlation: float = 0.5
) -> DataFrame:
    """Cities and products whose stations change prices together, strongest first to look at.

    A station's weekly price changes are taken relative to the national change of that product
    and week, so that a common cost shock is no sign of coordination, and scaled to unit
    size. co_movement is the mean correlation over all pairs of stations. It follows from
    the square of each week's sum, so pairs are never listed. price_spread_pct is the mean
    spread of prices between stations; coordinated markets tend to have a small one. A market is
    flagged when it has enough stations and weeks and a co_movement of `min_correlation` or more.
    """
    rows = _priced(typed).where("station_id IS NOT NULL AND product IS NOT NULL AND city IS NOT NULL AND sale_price > 0")
    raw = rows.groupBy("state", "city", "product", "station_id", week_start(_day()).alias("week")).agg(
        F.sum(_price()).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    market = ["state", "city", "product"]
    spelled = raw.withColumns({c: normalize_spelling(F.col(c)) for c in ("state", "city")})
    weekly = spelled.groupBy(*market, "station_id", "week").agg(
        (F.sum("_sum") / F.sum("_n")).alias("price")
    )
    station = Window.partitionBy(*market, "station_id")
    before = F.lag(F.struct("week", "price")).over(station.orderBy("week"))
    moved = weekly.withColumn("_before", before).withColumn(
        "change", F.when(F.datediff("week", "_before.week") == 7, F.log("price") - F.log("_before.price"))
    )
    national = moved.groupBy("product", "week").agg(F.avg("change").alias("_national"))
    local = join_groups(moved, national, ["product", "week"]).withColumn("_local", F.col("change") - F.col("_national"))
    size = F.sqrt(F.avg(F.col("_local") ** 2).over(station))
    scaled = local.withColumn("_z", F.when(size > 1e-9, F.col("_local") / size))
    weeks = scaled.groupBy(*market, "week").agg(
        F.count("_z").alias("_moves"),
        F.sum("_z").alias("_together"),
        F.sum(F.col("_z") ** 2).alias("_alone"),
        (100 * F.stddev_pop("price") / F.avg("price")).alias("_spread"),
    )
    pairs = F.sum(F.col("_moves") * (F.col("_moves") - 1))
    stations = weekly.groupBy(*market).agg(F.count_distinct("station_id").alias("stations"))
    screened = weeks.groupBy(*market).agg(
        F.count(F.when(F.col("_moves") > 1, 1)).alias("weeks"),
        F.try_divide(F.sum(F.col("_together") ** 2 - F.col("_alone")), pairs).alias("co_movement"),
        F.avg("_spread").alias("price_spread_pct"),
    )
    enough = (F.col("stations") >= min_stations) & (F.col("weeks") >= min_weeks)
    flagged = enough & F.coalesce(F.col("co_movement") >= min_correlation, F.lit(False))
    return join_groups(screened, stations, market).select(
        *market, "stations", "weeks", "co_movement", "price_spread_pct", flagged.alias("flagged")
    )
