"""Price series: previous observation of each station and product, latest station row.

A series is one (station_id, product) ordered by date, then by the tie columns. A plain
window over the series would put all rows of a station in one task, and one tax id can
hold a large share of all rows. The series order is split into segments
that share the leading order columns, e.g. (series, day, price): inside a segment the
previous row has the same date and price, and the first row of a segment follows the
previous segment, found by a window over the distinct segments (one row per series,
day and price, bounded by the calendar and the price grid, not by the rows). The
segments are joined back on the key the detail rows are partitioned by. Repeated rows
are collapsed before any window, so a large group of copies never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions.text import HASHES, row_hashes
from pricetrail.profile import (
    DATE_COLUMN,
    RAW_COLUMNS,
    HISTORY_COLUMNS,
    SERIES_KEYS,
    SERIES_TIE_COLUMNS,
    STATION_COLUMNS,
    STATION_KEY,
    STATION_TIE_COLUMNS,
)
from pricetrail.workspace import join_groups

_SEGMENT = "_segment"


def _asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


# Copies of one row expanded where the row is; those beyond are spread over tasks in chunks.
COPIES_PER_TASK = 100_000


def price_history(
    silver: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    day: str = DATE_COLUMN,
    price: str = "sale_price",
    ties: Sequence[str] = SERIES_TIE_COLUMNS,
) -> DataFrame:
    """Each row with the previous row's price and date in its series, and the days between.

    Series order: date ascending with NULL first, then price and the tie columns ascending
    with NULLs last. NULL keys form their own series; NULL values are not skipped.
    One row out per row in. Keys that are no survey column come first in the result.

    Rows equal in every column are collapsed first (map-side), so any number of copies
    costs one row in the windows: the first copy follows the previous distinct row, and
    every further copy follows an identical row (same price and date, 0 days). Copies are
    expanded again after the windows; only very large groups of them are spread over tasks.
    """
    keys = list(keys)
    own_keys = [k for k in keys if k not in RAW_COLUMNS]
    columns = own_keys + [c for c in RAW_COLUMNS if c in silver.columns]
    distinct = silver.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    rows = distinct.withColumn(_SEGMENT, F.struct(*[F.col(k) for k in keys], F.col(day), F.col(price)))

    # Within a (series, day, price) segment every row after the first follows a row
    # with the same price and date; only the first row needs the previous segment.
    within = Window.partitionBy(_SEGMENT).orderBy(*_asc_nulls_last(ties))
    detail = rows.withColumn("_position", F.row_number().over(within))

    # Segments in series order (date with NULL first, then price with NULLs last): one
    # row per series, day and price, so a window per series stays small.
    across = Window.partitionBy(*[F.col(f"{_SEGMENT}.{k}") for k in keys]).orderBy(
        F.col(f"{_SEGMENT}.{day}").asc_nulls_first(), F.col(f"{_SEGMENT}.{price}").asc_nulls_last()
    )
    segments = rows.select(_SEGMENT).distinct().select(
        _SEGMENT,
        F.lag(F.col(f"{_SEGMENT}.{price}")).over(across).alias("_prev_segment_price"),
        F.lag(F.col(f"{_SEGMENT}.{day}")).over(across).alias("_prev_segment_day"),
    )
    # There are nearly as many segments as rows. Spark would judge them by the size of the
    # compressed files and collect them on the driver to broadcast them.
    segments = segments.hint("merge")

    copy = F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(COPIES_PER_TASK)))).alias("_copy")
    expanded = detail.join(segments, _SEGMENT, "left").select("*", copy)
    first = (F.col("_position") == 1) & (F.col("_copy") == 1)
    near = expanded.select(
        *columns,
        F.when(first, F.col("_prev_segment_price")).otherwise(F.col(price)).alias("prev_sale_price"),
        F.when(first, F.col("_prev_segment_day")).otherwise(F.col(day)).alias("prev_collected_on"),
    )
    out = near.unionByName(_further_copies(distinct, columns, day, price))
    out = out.withColumn("days_since_prev", F.datediff(F.col(day), F.col("prev_collected_on")))
    out = out.withColumns({"year": F.year(day), "month": F.month(day)})
    return out.select(*own_keys, *[c for c in HISTORY_COLUMNS if c in out.columns])


def _further_copies(distinct: DataFrame, columns: list[str], day: str, price: str) -> DataFrame:
    """Copies beyond COPIES_PER_TASK of every row, each following an identical row."""
    repeated = distinct.where(F.col("_copies") > COPIES_PER_TASK).withColumn("_extra", F.col("_copies") - COPIES_PER_TASK)
    chunks = F.sequence(F.lit(0), F.floor((F.col("_extra") - 1) / COPIES_PER_TASK).cast("int"))
    spread = repeated.select(*columns, "_extra", F.explode(chunks).alias("_chunk")).withColumn(
        "_count", F.least(F.lit(COPIES_PER_TASK), F.col("_extra") - F.col("_chunk") * COPIES_PER_TASK)
    )
    # An explicit task count keeps adaptive execution from merging the chunks back.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = spread.repartition(tasks, F.xxhash64(*columns, F.col("_chunk")))
    copies = spread.select(*columns, F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("_n"))
    return copies.select(*columns, F.col(price).alias("prev_sale_price"), F.col(day).alias("prev_collected_on"))


def latest_per_key(
    df: DataFrame,
    key: str = STATION_KEY,
    day: str = DATE_COLUMN,
    ties: Sequence[str] = STATION_TIE_COLUMNS,
    columns: Sequence[str] = STATION_COLUMNS,
) -> DataFrame:
    """The newest row of each key (NULL dates last, ties ascending with NULLs last).

    Row number 1 per key; Spark plans it as a group limit on both sides of the shuffle,
    so a hot key sends at most one row per input partition.
    """
    newest_first = Window.partitionBy(key).orderBy(
        F.col(day).desc_nulls_last(), *_asc_nulls_last(ties)
    )
    ranked = df.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.where(F.col("_rank") == 1).select(*columns)


def station_dimension(silver: DataFrame) -> DataFrame:
    """One row per station id (NULL id included), all values from its newest row."""
    return latest_per_key(silver)


def day_groups(
    rows: DataFrame, key: str, day: str, columns: Sequence[str], carried: str
) -> tuple[DataFrame, DataFrame]:
    """Each station's distinct attributes of each day, in order, without moving their texts per day.

    A station repeats its name and address nearly every day, so rows are shuffled with a hash of
    the attributes in place of the texts. Only days with several attributes need the texts to put
    these in order (ascending, NULLs last); they get them from the table of distinct attributes.

    Returns the groups (`key`, `day`, the hashes, the `carried` column, its value `_previous` in the
    group before on that day, `_position` from 1, `_is_last`), and the attributes by `key` and hashes.
    """
    hashes = row_hashes(columns)
    texts = rows.select(key, *columns).distinct().select(key, *columns, *hashes)
    groups = rows.select(key, day, carried, *hashes).distinct()
    groups = groups.withColumn("_groups", F.count(F.lit(1)).over(Window.partitionBy(key, day)))
    alone = groups.where("_groups = 1").select(
        key, day, *HASHES, carried, F.lit(None).cast(rows.schema[carried].dataType).alias("_previous"),
        F.lit(1).alias("_position"), F.lit(True).alias("_is_last"),
    )
    within = Window.partitionBy(key, day).orderBy(*_asc_nulls_last(columns))
    several = groups.where("_groups > 1").drop(carried).join(texts, [key, *HASHES]).withColumns(
        {"_previous": F.lag(carried).over(within), "_position": F.row_number().over(within)}
    )
    several = several.select(*alone.columns[:-1], (F.col("_position") == F.col("_groups")).alias("_is_last"))
    return alone.unionByName(several), texts


def station_versions(typed: DataFrame) -> DataFrame:
    """Every version of each station's attributes, with the days it was valid.

    Rows need a station id and a date. A station has one set of attributes per surveyed day,
    chosen by the order that `station_dimension` uses; days in a row with equal attributes
    form one version, valid until the day before the next one starts. The windows over a
    station see one short row per day, so a busy tax id stays small.
    """
    rows = typed.where(F.col(STATION_KEY).isNotNull() & F.col(DATE_COLUMN).isNotNull())
    groups, texts = day_groups(rows, STATION_KEY, DATE_COLUMN, STATION_TIE_COLUMNS, carried="brand")
    days = groups.where("_position = 1").select(STATION_KEY, F.col(DATE_COLUMN).alias("valid_from"), *HASHES)
    by_day = Window.partitionBy(STATION_KEY).orderBy("valid_from")
    now = F.struct(*HASHES)
    starts = days.withColumn("_before", F.lag(now).over(by_day)).where(~now.eqNullSafe(F.col("_before")))
    ended = starts.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_day), 1))
    return ended.join(texts, [STATION_KEY, *HASHES]).select(
        *STATION_COLUMNS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def observations_as_of(typed: DataFrame, as_of: str) -> DataFrame:
    """All observations under the attributes that their stations had on one day.

    These are those of the station's last surveyed day up to then, as in `station_versions`;
    NULL for a station first surveyed later. One row per station is joined, broadcast if that
    is little, so a busy tax id needs no task of its own.
    """
    attributes = [c for c in STATION_COLUMNS if c != STATION_KEY]
    known = typed.where(F.col(STATION_KEY).isNotNull() & (F.col(DATE_COLUMN) <= F.lit(as_of).cast("date")))
    rows = typed.select(STATION_KEY, "product", DATE_COLUMN, "sale_price", "purchase_price", "unit")
    return join_groups(rows, latest_per_key(known), [STATION_KEY], max_broadcast_rows=100_000).select(*rows.columns, *attributes)


def merged_station_history(silver: DataFrame, clusters: DataFrame) -> DataFrame:
    """Price history in which all tax ids of one outlet cluster are one station, `outlet_id`.

    `clusters` maps station_id to cluster_id, as `outlet_clusters` does. A new owner's first
    row thus follows the last one of the earlier owner.
    """
    outlets = clusters.select(STATION_KEY, F.col("cluster_id").alias("outlet_id"))
    keys = ("outlet_id", "product")
    ties = [c for c in RAW_COLUMNS if c not in (*keys, DATE_COLUMN, "sale_price")]
    return price_history(join_groups(silver, outlets, [STATION_KEY]), keys=keys, ties=ties)


# Order of a station's rows across products when looking for brand changes.
SWITCH_TIE_COLUMNS = (
    *STATION_TIE_COLUMNS,
    "product",
    "sale_price",
)


def brand_switches(
    typed: DataFrame,
    key: str = STATION_KEY,
    day: str = DATE_COLUMN,
    brand: str = "brand",
    ties: Sequence[str] = SWITCH_TIE_COLUMNS,
) -> DataFrame:
    """Rows whose brand differs (NULL-safe) from the station's preceding row.

    Rows need a station id and a date. A station's rows are ordered by date, then by
    `ties`. Rows sharing the date and the tie columns up to the brand are consecutive
    and carry one brand, so only the first row of each such group can change brand, and
    its predecessor is the previous group. Groups are ordered within a station's day; the
    first group of a day follows the last one of the station's previous day, found in a
    table of one row per station and day. So a tax id with many outlets stays split by day.
    """
    ties = list(ties)
    leading = ties[: ties.index(brand) + 1]
    rows = typed.where(F.col(key).isNotNull() & F.col(day).isNotNull())
    groups, _ = day_groups(rows, key, day, leading, carried=brand)
    first, last = F.col("_position") == 1, F.col("_is_last")

    # The first and the last group of each day, which may be one.
    days = groups.where(first | last).groupBy(key, day).agg(
        F.max(F.when(first, F.col(brand))).alias("_first_brand"), F.max(F.when(last, F.col(brand))).alias("_last_brand")
    )
    across = Window.partitionBy(key).orderBy(day)
    heads = days.select(
        key, day, F.col("_first_brand").alias(brand), F.lag("_last_brand").over(across).alias("_previous"),
        F.row_number().over(across).alias("_day_number"),
    ).where("_day_number > 1").drop("_day_number")
    followed = heads.unionByName(groups.where(~first).select(*heads.columns))
    return followed.where(~F.col(brand).eqNullSafe(F.col("_previous"))).select(
        F.col(key).alias("station_id"),
        F.col(day).alias("changed_on"),
        F.col("_previous").alias("from_brand"),
        F.col(brand).alias("to_brand"),
    )
