"""How long prices last, what moves the national mean, and how stations stand against rivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.calendar import month_start
from pricetrail.functions.stats import exact_mean
from pricetrail.functions.text import digits_only
from pricetrail.operators import reports

SERIES = ("station_id", "product")
POSTAL_DIGITS = 8


def price_spell_survival(typed: DataFrame) -> DataFrame:
    """Per product and length, how many price spells lasted that long and ended then.

    A spell is a run of surveyed days with the same lowest price; the last one of a station
    and product is unfinished and counts as at risk only (the Kaplan-Meier estimate). The
    windows see one row per series and day, and one per product and length.
    """
    rows = typed.select(*SERIES, "collected_on", "sale_price").dropna()
    days = rows.groupBy(*SERIES, "collected_on").agg(F.min("sale_price").alias("price"))
    by_day = Window.partitionBy(*SERIES).orderBy("collected_on")
    whole = Window.partitionBy(*SERIES)
    marked = days.withColumns({"_before": F.lag("price").over(by_day), "_last": F.max("collected_on").over(whole)})
    starts = marked.where(F.col("_before").isNull() | (F.col("price") != F.col("_before")))
    spells = starts.withColumn("_next", F.lead("collected_on").over(by_day)).select(
        "product",
        F.datediff(F.coalesce("_next", "_last"), "collected_on").alias("days"),
        F.col("_next").isNotNull().cast("long").alias("_ended"),
    )
    lengths = spells.groupBy("product", "days").agg(F.count(F.lit(1)).alias("_spells"), F.sum("_ended").alias("ended"))
    longer = Window.partitionBy("product").orderBy(F.desc("days"))
    shorter = Window.partitionBy("product").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    risk = lengths.withColumn("at_risk", F.sum("_spells").over(longer)).where("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter)
    return risk.select("product", "days", "at_risk", "ended", survival.alias("survival"))


def price_change_decomposition(typed: DataFrame) -> DataFrame:
    """Each month's change of the mean price, split into price changes and changes of the sample.

    A station's price in a month is the mean of its rows. `price_ratio` compares the stations
    surveyed in both months only; the rest of the change comes from surveying others.
    """
    rows = typed.select(*SERIES, "collected_on", "sale_price").dropna().where("sale_price > 0")
    stations = rows.groupBy(*SERIES, month_start(F.col("collected_on")).alias("month")).agg(exact_mean(F.col("sale_price")).alias("price"))
    by_month = Window.partitionBy(*SERIES).orderBy("month")
    stations = stations.withColumns({"_month": F.lag("month").over(by_month), "_price": F.lag("price").over(by_month)})
    matched = F.col("_month") == F.add_months("month", -1)
    months = stations.groupBy("product", "month").agg(
        F.avg("price").alias("avg_price"),
        F.count_if(matched).alias("matched_stations"),
        F.avg(F.when(matched, F.col("price"))).alias("_now"),
        F.avg(F.when(matched, F.col("_price"))).alias("_then"),
    )
    in_order = Window.partitionBy("product").orderBy("month")
    months = months.withColumns({"_month": F.lag("month").over(in_order), "prev_avg_price": F.lag("avg_price").over(in_order)})
    total, price = F.col("avg_price") / F.col("prev_avg_price"), F.col("_now") / F.col("_then")
    return months.where(matched).select(
        "product", "month", "avg_price", "prev_avg_price", total.alias("total_ratio"), "matched_stations",
        price.alias("price_ratio"), (total / price).alias("sample_ratio"),
    )


def local_rivals(typed: DataFrame, stations: DataFrame, min_rivals: int = 3, max_days: int = 90) -> DataFrame:
    """Each station's latest price against those of its nearest competitors.

    The area of a station and product is the longest beginning of its postal code that at least
    `min_rivals` other stations selling the product share. Areas are summed up as one row per
    distinct price, so one that holds many stations is ordered by the few prices in it.
    """
    newest = typed.agg(F.max("collected_on")).first()[0]
    prices = reports.latest_price_per_station_product(typed).where(F.datediff(F.lit(newest).cast("date"), "latest_on") <= max_days)
    code = digits_only(F.col("postal_code"))
    located = stations.select("station_id", code.alias("_code")).where(F.length("_code") == POSTAL_DIGITS)
    areas = (
        prices.select(*SERIES, F.col("latest_price").alias("price"))
        .join(located, "station_id")
        .withColumn("_digits", F.explode(F.sequence(F.lit(1), F.lit(POSTAL_DIGITS))))
        .withColumn("area", F.substring(F.col("_code"), F.lit(1), F.col("_digits")))
    )
    area = ["product", "area"]
    ladder = areas.groupBy(*area, "price").agg(F.count(F.lit(1)).alias("_n"))
    whole, by_price = Window.partitionBy(*area), Window.partitionBy(*area).orderBy("price")
    lower = F.expr(
        "sum(_n) over (partition by product, area order by price range between unbounded preceding and 0.000001D preceding)"
    )
    lowest = F.min("price").over(whole)
    ladder = ladder.select(
        *[F.col(c).alias(f"_{c}") for c in (*area, "price")],
        (F.sum("_n").over(whole) - 1).alias("rivals"),
        F.sum(F.col("price") * F.col("_n")).over(whole).alias("_sum"),
        F.when((lowest < F.col("price")) | (F.col("_n") > 1), lowest).otherwise(F.lead("price").over(by_price)).alias("rivals_min"),
        F.coalesce(lower, F.lit(0)).alias("cheaper_rivals"),
    ).where(F.col("rivals") >= min_rivals)
    same = F.col("product").eqNullSafe(F.col("_product")) & (F.col("area") == F.col("_area")) & (F.col("price") == F.col("_price"))
    values = ["price", "area", "rivals", "rivals_avg", "rivals_min", "cheaper_rivals"]
    found = areas.join(ladder, same).withColumn("rivals_avg", (F.col("_sum") - F.col("price")) / F.col("rivals"))
    nearest = found.groupBy(*SERIES).agg(F.max_by(F.struct(*values), "_digits").alias("_best"))
    return nearest.select(*SERIES, "_best.*")
