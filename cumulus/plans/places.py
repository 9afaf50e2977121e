"""Finding location keys that mean one place, and a warehouse with one key for each place.

A location key hashes coordinates and name as they came, so a misspelt or
missing name or a missing coordinate gives a place a second key. Keys whose
locations agree in all but that are linked, and linked keys become one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cumulus import schemas
from cumulus.functions import location_key
from cumulus.operators.components import connected_components
from cumulus.plans.backfill import history_closed_form, staged_by_run
from cumulus.plans.refresh import HISTORY_PARTITION, HISTORY_STORED
from cumulus.session import new_folder, stored
from cumulus.sources import inputs
from cumulus.sources.tables import replace_table, table_path

MOST_EDITS = 2
# Letters of a name from which some are left out to find names that differ in few edits.
PREFIX = 6
_TOLERANCE = "0.01"


def _without_one(texts: Column) -> Column:
    """Each text with each of its characters left out in turn."""
    return F.flatten(F.transform(texts, lambda text: F.transform(
        F.when(text != "", F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))))


def edit_keys(name: Column) -> Column:
    """Texts of which two names share at least one if they are at most two edits apart.

    These are all ways to leave out up to two of the first letters. An edit
    changes at most one letter at the start of either name, and leaving out the
    changed ones makes the starts equal. Long names have no more keys than short ones.
    """
    whole = F.array(F.substring(name, 1, PREFIX))
    one = F.array_distinct(_without_one(whole))
    return F.array_distinct(F.concat(whole, one, _without_one(one)))


def _cells(axis: str, reach: int) -> Column:
    """The cells of 0.01 degrees around a coordinate, ``reach`` to each side."""
    cell = F.floor(F.col(axis) * 100)
    return F.array(*[cell + step for step in range(-reach, reach + 1)])


def _keys(reach: int, searching: bool) -> Column:
    """Under which keys a location is listed, or looks for others.

    At most one part of a pair may be missing, and the others lead to it. Only
    locations that lack a part look for others without regard to that part.
    """
    nowhere, anything = F.array(F.lit(None).cast("long")), F.array(F.lit(""))
    lat, lon, name = (F.col(part).isNotNull() for part in ("latitude", "longitude", "name"))
    ways = [
        (lat & lon & name, _cells("latitude", reach), _cells("longitude", reach), F.col("edit_keys")),
        (lat & lon & (~name if searching else F.lit(True)), _cells("latitude", reach), _cells("longitude", reach), anything),
        (lon & name & (~lat if searching else F.lit(True)), nowhere, _cells("longitude", reach), F.col("edit_keys")),
        (lat & name & (~lon if searching else F.lit(True)), _cells("latitude", reach), nowhere, F.col("edit_keys")),
    ]

    def combined(way: int, lats: Column, lons: Column, texts: Column) -> Column:
        return F.flatten(F.transform(lats, lambda a: F.flatten(F.transform(lons, lambda b: F.transform(
            texts, lambda text: F.xxhash64(F.lit(way), F.coalesce(a, F.lit(0)), F.coalesce(b, F.lit(0)), text))))))

    nothing = F.array().cast("array<long>")
    return F.explode(F.concat(*[
        F.when(holds, combined(way, *parts)).otherwise(nothing) for way, (holds, *parts) in enumerate(ways)]))


def agreeing_locations(locations: DataFrame) -> DataFrame:
    """Pairs (u, v) of keys whose locations agree; ``locations`` has location_key, latitude, longitude and city_name.

    Coordinates may differ by 0.01 degrees each and names by two edits, without
    regard to case and outer spaces. One part may be missing on either side.
    """
    name = F.lower(F.trim("city_name"))
    listed = locations.select(
        "location_key", "latitude", "longitude", F.when(name != "", name).alias("name")
    ).withColumn("edit_keys", edit_keys(F.col("name")))
    columns = ("location_key", "latitude", "longitude", "name")
    found = listed.select(*columns, _keys(0, searching=False).alias("key"))
    seeking = listed.select(*[F.col(c).alias(f"other_{c}") for c in columns], _keys(1, searching=True).alias("key"))
    near = {axis: F.abs(F.col(axis) - F.col(f"other_{axis}")) <= F.lit(_TOLERANCE).cast("decimal(12,6)")
            for axis in ("latitude", "longitude")}
    near["name"] = F.levenshtein("name", "other_name") <= MOST_EDITS
    missing = sum((part.isNull().cast("int") for part in near.values()), F.lit(0))
    agree = missing < 2
    for part in near.values():
        agree = agree & F.coalesce(part, F.lit(True))
    # Both sides have many keys for each location, far more rows than the small table they come from suggests.
    return found.join(seeking.hint("merge"), "key").where((F.col("location_key") != F.col("other_location_key")) & agree).select(
        F.col("location_key").alias("u"), F.col("other_location_key").alias("v")).distinct()


def place_keys(spark: SparkSession, landing: DataFrame) -> DataFrame:
    """(location_key, place_key, rows): each key with that of its place, the one with the most rows."""
    keyed = landing.groupBy("latitude", "longitude", "city_name").agg(F.count("*").alias("rows")).withColumn(
        "location_key", location_key(F.col("latitude"), F.col("longitude"), F.col("city_name")))
    locations = stored(spark, keyed, "locations")
    groups = connected_components(spark, agreeing_locations(locations))
    counts = locations.groupBy("location_key").agg(F.sum("rows").alias("rows"))
    grouped = counts.join(groups, counts["location_key"] == groups["vertex"], "left").select(
        "location_key", "rows", F.coalesce("component", "location_key").alias("place"))
    leading = grouped.groupBy("place").agg(F.min(F.struct((-F.col("rows")).alias("less"), "location_key"))["location_key"].alias("place_key"))
    return stored(spark, grouped.join(leading, "place").select("location_key", "place_key", "rows"), "place-keys")


def merge_places(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Build a warehouse with one key for each place; returns the table that leads from old keys to new ones.

    - ``place_keys``: every location key with its place and its rows
    - ``dim_location``: one row for each place, as most of its rows describe it
    - ``fact_weather_history``: the archive replayed run by run under the new
      keys, so a reading that came under two keys is stored once
    """
    raw = inputs.weather_raw(spark, data_dir)
    replace_table(place_keys(spark, raw), table_path(warehouse, "place_keys"))
    keys = spark.read.parquet(table_path(warehouse, "place_keys"))

    described = raw.groupBy("country", "city_name", "latitude", "longitude").agg(F.count("*").alias("rows")).withColumn(
        "location_key", location_key(F.col("latitude"), F.col("longitude"), F.col("city_name")))
    attributes = ("country", "city_name", "latitude", "longitude")
    best = Window.partitionBy("place_key").orderBy(
        F.col("own").desc(), F.col("rows").desc(), *[F.col(name).asc_nulls_last() for name in attributes])
    members = (
        described.join(keys.drop("rows"), "location_key").withColumn("own", F.col("location_key") == F.col("place_key"))
        .withColumn("rank", F.row_number().over(best)).where("rank = 1")
        .select(F.col("place_key").alias("location_key"), *attributes))
    replace_table(members, table_path(warehouse, "dim_location"), schemas.WAREHOUSE_TABLES["dim_location"])

    staged = staged_by_run(spark, data_dir).join(keys.drop("rows"), "location_key").withColumn("location_key", F.col("place_key"))
    history = history_closed_form(stored(spark, staged.drop("place_key"), "staged-places"))
    once = Window.partitionBy("location_key", "entry_date").orderBy(*[
        F.col(name).asc_nulls_last() for name in schemas.names(schemas.FACT_HISTORY)])
    replace_table(
        history.withColumn("_copy", F.row_number().over(once)).where("_copy = 1")
        .withColumn(HISTORY_PARTITION, F.col("entry_date").cast("date")),
        table_path(warehouse, "fact_weather_history"), HISTORY_STORED, [HISTORY_PARTITION])
    return keys


def merge_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location key of the archive with the key of its place, after the warehouse was rebuilt under those."""
    return merge_places(spark, data_dir, new_folder(spark, "merged-places")).select("location_key", "place_key", "rows")
