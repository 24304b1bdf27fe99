"""Declared schemas of the raw input tables and a checked reader.

Each table is read from ``<root>/<name>.parquet`` with only the columns it
declares, so a missing column fails fast with its name instead of surfacing
later as a null.  Column pruning and filter pushdown still reach the scan
because the read is a plain Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HOURS = [f"{h:02d}" for h in range(5, 25)]
RIDERSHIP_COUNT_COLUMNS = [f"board_{h}" for h in HOURS] + [f"alight_{h}" for h in HOURS]

SCHEMAS: dict[str, T.StructType] = {
    "shops": T.StructType([
        T.StructField("shop_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("major_category", T.StringType()),
        T.StructField("minor_category", T.StringType()),
        T.StructField("region_code", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]),
    "cafe_listings": T.StructType([
        T.StructField("listing_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("borough", T.StringType()),
        T.StructField("region_code", T.LongType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("locality_code", T.LongType()),
    ]),
    "chain_stores": T.StructType([
        T.StructField("store_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("borough", T.StringType()),
        T.StructField("address", T.StringType()),
    ]),
    "geocode_responses": T.StructType([
        T.StructField("address", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("status", T.IntegerType()),
    ]),
    "stations": T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]),
    "ridership": T.StructType(
        [
            T.StructField("record_no", T.LongType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("line", T.StringType()),
            T.StructField("station", T.StringType()),
        ]
        + [T.StructField(c, T.LongType()) for c in RIDERSHIP_COUNT_COLUMNS]
    ),
    "bus_stops": T.StructType([
        T.StructField("stop_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]),
    "living_population": T.StructType([
        T.StructField("reading_date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("region_code", T.LongType()),
        T.StructField("cell_id", T.StringType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("published_at", T.TimestampType()),
    ]),
    "land_parcels": T.StructType([
        T.StructField("parcel_id", T.LongType()),
        T.StructField("borough_code", T.IntegerType()),
        T.StructField("locality_code", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]),
    "landmarks": T.StructType([
        T.StructField("landmark_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("borough", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("opened_month", T.IntegerType()),
    ]),
    "region_income": T.StructType([
        T.StructField("quarter", T.IntegerType()),
        T.StructField("region_code", T.LongType()),
        T.StructField("avg_income", T.DoubleType()),
    ]),
    "region_workers": T.StructType([
        T.StructField("quarter", T.IntegerType()),
        T.StructField("region_code", T.LongType()),
        T.StructField("workers", T.LongType()),
    ]),
}


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns a job requires."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    """Fail with the names of any required columns that ``df`` lacks."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema, checking its columns.

    The file's own schema is checked against the declaration first, so a
    file without a declared column fails here naming that column.
    """
    schema = SCHEMAS[name]
    path = table_path(root, name)
    raw = spark.read.parquet(path)
    require_columns(raw, schema.fieldNames(), f"table {name} at {path}")
    return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
