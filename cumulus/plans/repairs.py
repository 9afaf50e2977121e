"""Repairs of what the archive brought into the warehouse. The archived rows stay as they arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus import schemas
from cumulus.functions import in_range, location_key
from cumulus.plans.backfill import (
    REPLAYED_LOCATIONS_SQL,
    RUN_ORDER,
    history_closed_form,
    location_members,
    replay_appends,
    staged_by_run,
)
from cumulus.plans.refresh import HISTORY_PARTITION, HISTORY_STORED, read_warehouse_table
from cumulus.plans.reports import VALID_TEMP
from cumulus.plans.warehouse import LOCATION_KEY_SQL
from cumulus.session import new_folder, stored
from cumulus.sources import inputs
from cumulus.sources.tables import replace_table, table_path

ZERO_CELSIUS = "273.15"


def to_celsius(landing: DataFrame) -> DataFrame:
    """Landing rows whose temperatures came in Kelvin, converted; all others unchanged.

    A row is in Kelvin if its temperature is a plausible one only then. The two
    plausible ranges don't overlap, so converting again changes nothing.
    """
    offset = F.lit(ZERO_CELSIUS).cast("decimal(12,6)")
    kelvin = in_range(F.col("temp") - offset, *VALID_TEMP)
    measures = ("temp", "feels_like", "temp_min", "temp_max")
    return landing.withColumns({
        name: F.when(kelvin, (F.col(name) - offset).cast("decimal(12,6)")).otherwise(F.col(name)) for name in measures})


def _write_history(spark: SparkSession, data_dir: str, landing: DataFrame, warehouse: str) -> DataFrame:
    """The history that replaying all runs over these landing rows gives."""
    staged = stored(spark, staged_by_run(spark, data_dir, landing=landing), "staged-runs")
    history = history_closed_form(staged).withColumn(HISTORY_PARTITION, F.col("entry_date").cast("date"))
    replace_table(history, table_path(warehouse, "fact_weather_history"), HISTORY_STORED, [HISTORY_PARTITION])
    return read_warehouse_table(spark, warehouse, "fact_weather_history")


def repair_kelvin_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history with all temperatures in Celsius; returns every reading whose temperature changed."""
    raw = inputs.weather_raw(spark, data_dir)
    # Of the history before, only the temperatures are compared.
    archived = stored(spark, staged_by_run(spark, data_dir).select(RUN_ORDER, "location_key", "entry_date", "temp"), "archived-runs")
    before = replay_appends(archived).where("_appended")
    after = _write_history(spark, data_dir, to_celsius(raw), new_folder(spark, "repaired-history"))
    sides = before.select("location_key", "entry_date", F.col("temp").alias("temp_before"), F.lit(None).cast("double").alias("temp_after"))
    # A place has one reading for each entry date, and one without a date.
    return sides.unionAll(
        after.select("location_key", "entry_date", F.lit(None).cast("double"), "temp")
    ).groupBy("location_key", "entry_date").agg(
        F.max("temp_before").alias("temp_before"), F.max("temp_after").alias("temp_after")
    ).where(~F.col("temp_before").eqNullSafe(F.col("temp_after")))


def corrected_locations(members: DataFrame, landing: DataFrame) -> DataFrame:
    """One row for each location key, with the country that most of its landing rows carry.

    Names and coordinates stay. Ties go to the first country in byte order; a
    key whose rows name none has none.
    """
    counts = landing.where("country is not null").groupBy("latitude", "longitude", "city_name", "country").count()
    per_key = counts.groupBy(
        location_key(F.col("latitude"), F.col("longitude"), F.col("city_name")).alias("location_key"), "country"
    ).agg(F.sum("count").alias("rows"))
    usual = per_key.groupBy("location_key").agg(F.min(F.struct((-F.col("rows")).alias("less"), "country"))["country"].alias("country"))
    places = members.groupBy("location_key").agg(F.min(F.struct("city_name", "latitude", "longitude")).alias("place"))
    return places.join(usual, "location_key", "left").select("location_key", "country", "place.*")


def correct_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the location dimension with one row for each key; returns the keys that were wrong or ambiguous."""
    warehouse = new_folder(spark, "corrected-locations")
    members = stored(spark, location_members(staged_by_run(spark, data_dir)), "location-members")
    replace_table(
        corrected_locations(members, inputs.weather_raw(spark, data_dir)), table_path(warehouse, "dim_location"),
        schemas.WAREHOUSE_TABLES["dim_location"])
    after = read_warehouse_table(spark, warehouse, "dim_location").select("location_key", "country")
    before = members.groupBy("location_key").agg(
        F.sort_array(F.collect_set("country")).alias("countries_before"), F.count("*").alias("rows_before"))
    only = F.get("countries_before", F.lit(0))
    return before.join(after, "location_key").where((F.col("rows_before") > 1) | ~only.eqNullSafe(F.col("country"))).select(
        "location_key", "country", "countries_before", "rows_before")


# Reference SQL (DuckDB dialect).
CORRECTED_LOCATIONS_SQL = f"""
with members as ({REPLAYED_LOCATIONS_SQL}),
landing as (select *, {LOCATION_KEY_SQL} as location_key from weather_raw),
votes as (
    select location_key, country, row_number() over (partition by location_key order by count(*) desc, country) as place
    from landing where country is not null group by 1, 2)
select m.location_key, any_value(v.country) as country,
    coalesce(list_sort(list(distinct m.country) filter (m.country is not null)), []) as countries_before, count(*) as rows_before
from members m left join votes v on v.location_key = m.location_key and v.place = 1
group by 1 having count(*) > 1 or any_value(m.country) is distinct from any_value(v.country)
"""

# Landing rows with all temperatures in Celsius.
CELSIUS_ROWS_SQL = """
select * exclude (kelvin) replace (
    if(kelvin, temp - 273.15, temp)::decimal(12,6) as temp, if(kelvin, feels_like - 273.15, feels_like)::decimal(12,6) as feels_like,
    if(kelvin, temp_min - 273.15, temp_min)::decimal(12,6) as temp_min,
    if(kelvin, temp_max - 273.15, temp_max)::decimal(12,6) as temp_max)
from (select *, coalesce(temp - 273.15 between -50 and 60, false) as kelvin from weather_raw)
"""
