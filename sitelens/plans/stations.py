"""Station list and ridership: conformed keys, daily volumes, peak bands, station master.

The ridership file is wide (one column per hour and direction).  Jobs here
sum the hour columns with null-safe column arithmetic, keep the first
delivery of a repeated (month, line, station) row by record number, and
aggregate to normalised (line_key, station_key) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.geo import in_study_box
from sitelens.functions.keys import line_key, station_key
from sitelens.operators.common import attach_scalars
from sitelens.session import staged
from sitelens.sources.tables import HOURS, RIDERSHIP_COUNT_COLUMNS, read_table

# Month and day count of the daily-volume window.
VOLUME_MONTH = 202412
VOLUME_DAYS = 31
# Peak bands by starting hour (half-open): morning 07-10, lunch 11-14, evening 15-20.
PEAK_BANDS = {
    "morning_peak": ["07", "08", "09"],
    "lunch_peak": ["11", "12", "13"],
    "evening_peak": ["15", "16", "17", "18", "19"],
}


class ManyToManyJoinError(RuntimeError):
    """Raised when the right side of a validated join repeats a key."""


def with_keys(df: DataFrame, line: str = "line", station: str = "station") -> DataFrame:
    return df.withColumn("line_key", line_key(line)).withColumn("station_key", station_key(station))


def normalize_station_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw (line, station) pair of either table with its shared join keys."""
    st = read_table(spark, root, "stations").select("line", "station").distinct().withColumn("in_stations", F.lit(True))
    rd = read_table(spark, root, "ridership").select("line", "station").distinct().withColumn("in_ridership", F.lit(True))
    pairs = st.join(rd, ["line", "station"], "full_outer")
    return with_keys(pairs).select(
        "line", "station", "line_key", "station_key",
        F.coalesce("in_stations", F.lit(False)).alias("in_stations"),
        F.coalesce("in_ridership", F.lit(False)).alias("in_ridership"),
    )


def first_deliveries(ridership: DataFrame) -> DataFrame:
    """One row per raw (month, line, station): the one with the smallest record_no."""
    w = Window.partitionBy("month", "line", "station").orderBy("record_no")
    return ridership.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _null_safe_sum(cols: list[str]):
    expr = F.lit(0).cast("bigint")
    for c in cols:
        expr = expr + F.coalesce(F.col(c), F.lit(0).cast("bigint"))
    return expr


def daily_volume_frame(ridership: DataFrame, month: int = VOLUME_MONTH, days: int = VOLUME_DAYS) -> DataFrame:
    rows = first_deliveries(ridership.where(F.col("month") == month))
    return (
        with_keys(rows)
        .withColumn("_total", _null_safe_sum(RIDERSHIP_COUNT_COLUMNS))
        .groupBy("line_key", "station_key")
        .agg(F.sum("_total").alias("_sum"))
        .select("line_key", "station_key", F.bround(F.col("_sum") / F.lit(float(days)), 0).cast("bigint").alias("daily_riders"))
    )


def daily_station_volume(spark: SparkSession, root: str) -> DataFrame:
    """Average daily riders per normalised line and station for one month."""
    return daily_volume_frame(read_table(spark, root, "ridership"))


def station_master_frame(spark: SparkSession, root: str) -> DataFrame:
    stations = with_keys(read_table(spark, root, "stations"))
    grouped = stations.groupBy("station_key").agg(
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
        F.count(F.lit(1)).alias("line_count"),
        F.sort_array(F.collect_list("line")).alias("lines"),
    )
    volume = (
        daily_volume_frame(read_table(spark, root, "ridership"))
        .groupBy("station_key").agg(F.sum("daily_riders").alias("daily_riders"))
    )
    return grouped.join(volume, "station_key", "left").select(
        "station_key", "lat", "lon", "line_count", "lines", "daily_riders"
    )


def station_master_table(spark: SparkSession, root: str) -> DataFrame:
    """The staged station master: built and written once per session, then reused."""
    return staged(spark, root, "station_master", lambda: station_master_frame(spark, root))


def build_station_master(spark: SparkSession, root: str) -> DataFrame:
    """One row per station key: mean position, lines served, daily riders; staged for features."""
    return station_master_table(spark, root)


def peak_band_frame(ridership: DataFrame, bands=PEAK_BANDS) -> DataFrame:
    rows = with_keys(first_deliveries(ridership))
    for band, hours in bands.items():
        rows = rows.withColumn(band, _null_safe_sum([f"{d}_{h}" for h in hours for d in ("board", "alight")]))
    return rows.groupBy("line_key", "station_key").agg(
        *[F.sum(b).alias(b) for b in bands],
        F.sort_array(F.collect_set("station")).alias("spellings"),
    )


def peak_band_totals(spark: SparkSession, root: str) -> DataFrame:
    """Morning, lunch and evening boardings plus alightings per normalised line and station."""
    return peak_band_frame(read_table(spark, root, "ridership"))


def validated_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join that refuses a right side repeating a key (many-to-many)."""
    repeats = right.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if repeats:
        raise ManyToManyJoinError(f"right side repeats key {[repeats[0][k] for k in keys]}")
    return left.join(right, keys, "inner")


def validated_peak_join(spark: SparkSession, root: str) -> DataFrame:
    """Peak-band totals attached to every matching station row, refusing a many-to-many join."""
    stations = with_keys(read_table(spark, root, "stations"))
    peaks = peak_band_frame(read_table(spark, root, "ridership")).drop("spellings")
    joined = validated_join(stations, peaks, ["line_key", "station_key"])
    return joined.select("station_id", "line_key", "station_key", "morning_peak", "lunch_peak", "evening_peak")


def ridership_match_report(spark: SparkSession, root: str) -> DataFrame:
    """Station key pairs without a ridership partner, their spellings, and the overall match rate."""
    stations = with_keys(read_table(spark, root, "stations"))
    rkeys = with_keys(read_table(spark, root, "ridership")).select("line_key", "station_key").distinct()
    skeys = stations.groupBy("line_key", "station_key").agg(F.sort_array(F.collect_set("station")).alias("spellings"))
    flagged = skeys.join(rkeys.withColumn("_m", F.lit(True)), ["line_key", "station_key"], "left")
    rate = flagged.agg((F.count_if(F.col("_m").isNotNull()) / F.count(F.lit(1))).alias("match_rate"))
    unmatched = flagged.where(F.col("_m").isNull())
    return attach_scalars(unmatched, rate).select("line_key", "station_key", "spellings", "match_rate")


def _spellings(**keys: Column) -> Column:
    """An array of tiers, best first, each with the spelling that counts in it."""
    return F.array(*(F.struct(F.lit(tier).alias("tier"), key.alias("key")) for tier, key in keys.items()))


def base_name(name: str) -> Column:
    return F.trim(F.substring_index(name, "(", 1))


def cascade_join(names: DataFrame, partners: DataFrame) -> DataFrame:
    """Each name's partner in the first tier that finds one: (station, partner, tier), nulls where none does.

    Both tables have distinct names in ``station``.  One equi-join on tier and spelling finds the partners of
    all tiers; of several in the best tier, the smallest by code point is taken.
    """
    name, base = F.col("station"), base_name("station")
    alias = F.when(name.endswith("역"), F.expr("left(station, char_length(station) - 1)")).otherwise(F.concat(name, F.lit("역")))
    known = partners.select(name.alias("partner"), F.explode(_spellings(exact=name, alias=name, base=base)).alias("k")).select("partner", "k.*")
    wanted = names.select("station", F.posexplode(_spellings(exact=name, alias=alias, base=base)).alias("rank", "k")).select("station", "rank", "k.*")
    best = wanted.join(known, ["tier", "key"]).groupBy("station").agg(F.min(F.struct("rank", "partner", "tier")).alias("best"))
    return names.join(best, "station", "left").select("station", "best.partner", "best.tier")


def cascade_name_join(spark: SparkSession, root: str, month: int = VOLUME_MONTH, days: int = VOLUME_DAYS) -> DataFrame:
    """Daily riders of every station name, found by exact name, else alias, else the name before its parenthesis."""
    rows = first_deliveries(read_table(spark, root, "ridership").where(F.col("month") == month))
    riders = rows.groupBy("station").agg(F.sum(_null_safe_sum(RIDERSHIP_COUNT_COLUMNS)).alias("_sum"))
    joined = cascade_join(read_table(spark, root, "stations").select("station").distinct(), riders.select("station"))
    daily = riders.select(F.col("station").alias("partner"), F.bround(F.col("_sum") / F.lit(float(days)), 0).cast("bigint").alias("daily_riders"))
    return joined.join(daily, "partner", "left").select("station", "partner", "tier", "daily_riders")


def filter_extent_and_period(spark: SparkSession, root: str, month: int = VOLUME_MONTH) -> DataFrame:
    """Station rows inside the study box and ridership rows of one month (filters reach the scan)."""
    st = read_table(spark, root, "stations").where(in_study_box("lat", "lon")).select(
        F.lit("station").alias("kind"), F.col("station_id").alias("id")
    )
    rd = read_table(spark, root, "ridership").where(F.col("month") == month).select(
        F.lit("ridership").alias("kind"), F.col("record_no").alias("id")
    )
    return st.unionByName(rd)
