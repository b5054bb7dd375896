"""Crashes that a load lost or stored wrongly: places for crashes without coordinates, and
repairs of labels, dates and weather links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_analytics.functions.measures import severity_label
from incident_analytics.functions.text import strip
from incident_analytics.operators.dedup import first_per_key
from incident_analytics.operators.joins import join_dimension
from incident_analytics.operators.ordering import with_running_sum_before
from incident_analytics.operators.validate import (
    BAD_COORDINATES,
    street_name,
    typed_lines,
    where_typed,
    with_casualties,
)
from incident_analytics.plans.crash_export import link_weather
from incident_analytics.plans.ingest import (
    ACCIDENTS,
    ALL_DAYS_CTE,
    CRASH_LINES_CTE,
    INGEST_CRASHES_SQL,
    WEATHER,
    accident_rows,
    ingest_crashes,
    ingest_weather,
    store_over,
)
from incident_analytics.session import fresh_folder
from incident_analytics.sources.raw_reports import REQUIRED_COLUMNS, read_crash_reports
from incident_analytics.sources.store import TableStore
from incident_analytics.sources.tables import (
    ACCIDENTS_SCHEMA,
    CRASH_REPORTS,
    WEATHER_READINGS,
    read_table,
)

# --- crashes without coordinates -----------------------------------------------------------

_STREET_KEY_SQL = r"nullif(nullif(upper(regexp_replace(street_name, '^\s+|\s+$', '', 'g')), ''), 'UNKNOWN')"

RECOVER_UNPLACED_CRASHES_SQL = f"""
WITH {ALL_DAYS_CTE}, {CRASH_LINES_CTE},
accidents AS (SELECT * FROM crash_records UNION ALL SELECT * FROM ({INGEST_CRASHES_SQL})),
places AS (
  SELECT zip_code, {_STREET_KEY_SQL} AS street, latitude, longitude
  FROM accidents WHERE NOT (latitude = 0 AND longitude = 0)),
by_street AS (SELECT zip_code, street, median(latitude) AS latitude, median(longitude) AS longitude
              FROM places WHERE street IS NOT NULL GROUP BY ALL),
by_zip AS (SELECT zip_code, median(latitude) AS latitude, median(longitude) AS longitude
           FROM places GROUP BY ALL),
unplaced AS (
  SELECT *, {_STREET_KEY_SQL} AS street FROM ct WHERE reason = 'bad_coordinates'
    AND accident_id NOT IN (SELECT accident_id FROM accidents WHERE accident_id IS NOT NULL)
    AND accident_id NOT IN (SELECT accident_id FROM ct WHERE reason IS NULL AND accident_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY src_order) = 1)
SELECT u.accident_id, u.crash_datetime, u.crash_date, u.borough, u.zip_code,
       coalesce(s.latitude, z.latitude) AS latitude, coalesce(s.longitude, z.longitude) AS longitude,
       u.street_name, 'ON_STREET' AS street_type, u.num_injuries, u.num_deaths, u.severity, d.weather_id,
       CASE WHEN s.zip_code IS NULL THEN 'zip' ELSE 'street' END AS placed_by
FROM unplaced u JOIN all_days d ON d.date = u.crash_date JOIN by_zip z ON z.zip_code = u.zip_code
LEFT JOIN by_street s ON s.zip_code = u.zip_code AND s.street = u.street
"""


# Two numbers as nearly all exports write them.
PLAIN_COORDINATES = r"^-?\d{1,3}\.\d+,-?\d{1,3}\.\d+$"

# Streets of a ZIP code (in rows) that are shipped whole to every task.  They are as many as
# a city has, however many crashes happen there.
MAX_BROADCAST_STREETS = 200_000


def street_key(street: Column) -> Column:
    """Street names that differ in case or padding only get one key; names that say nothing
    get null."""
    bare = F.upper(strip(street))
    return F.when(~bare.isin("", "UNKNOWN"), bare)


def unplaced_crashes(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """The first line of each crash that has a time but, on every line, no coordinates, and
    that is not ``stored``.

    Typing a line costs far more than looking up its id, so lines of stored crashes, which
    are nearly all, are left out first."""
    reports = read_crash_reports(raw).withColumn("COLLISION_ID", F.col("COLLISION_ID").try_cast("bigint"))
    reports = reports.where("COLLISION_ID IS NOT NULL")
    # A line with coordinates only tells, by its time, whether the crash has a valid line.
    # Its other texts are replaced, so that the lookup need not shuffle them.
    placed = F.concat("LATITUDE", F.lit(","), "LONGITUDE").rlike(PLAIN_COORDINATES)
    unread = [c for c in REQUIRED_COLUMNS if c not in ("COLLISION_ID", "CRASH_DATE", "CRASH_TIME")]
    reports = reports.withColumn("placed", placed)
    reports = reports.withColumns({c: F.when(F.col("placed"), "0").otherwise(F.col(c)) for c in unread})
    ids = stored.select(F.col("accident_id").alias("COLLISION_ID"))
    timed = F.col("reason").isNull() | (F.col("reason") == BAD_COORDINATES)
    lines = where_typed(typed_lines(reports.drop("placed").join(ids, "COLLISION_ID", "left_anti")), timed)
    # Valid lines come first, so an id that has one drops out.
    lines = lines.withColumnRenamed("collision_id", "accident_id").withColumn(
        "order", F.struct(F.col("reason").isNotNull(), "src_order")
    )
    firsts = first_per_key(lines, "accident_id", order="order")
    return with_casualties(firsts.where(F.col("reason").isNotNull()).drop("reason", "order", "latitude", "longitude"))


def median_places(accidents: DataFrame, zips: DataFrame, streets: DataFrame | None = None) -> DataFrame:
    """Median latitude and longitude of the crashes of each ZIP code in ``zips`` (street
    null) and of each of its streets (``street_key``), or only of those in ``streets``;
    failed placements at (0, 0) do not count.

    Crashes are first counted by strips of a thousandth of a degree.  Only those in the
    strips that hold the middle are then ranked, by running counts over ranges, so a ZIP
    code with very many crashes is neither shuffled whole nor gathered in one task."""
    located = accidents.where(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    rows = join_dimension(located, zips.select("zip_code").distinct(), "zip_code", "left_semi").select(
        "zip_code", street_key(F.col("street_name")).alias("street"), "latitude", "longitude"
    )
    if streets is not None:
        wanted = streets.select("zip_code", "street").dropna().distinct().withColumn("wanted", F.lit(True))
        rows = join_dimension(rows, wanted, ["zip_code", "street"], "left", MAX_BROADCAST_STREETS)
        rows = rows.withColumn("street", F.when(F.col("wanted"), F.col("street")))
    # The empty street stands for the whole ZIP code.
    whole = F.lit("")
    groups = F.when(F.col("street").isNull(), F.array(whole)).otherwise(F.array(whole, "street"))
    rows = rows.withColumn("street", F.explode(groups))
    axes = F.explode(F.create_map(F.lit("latitude"), "latitude", F.lit("longitude"), "longitude"))
    group = ["axis", "zip_code", "street"]
    values = rows.select("zip_code", "street", axes.alias("axis", "value")).where("value IS NOT NULL")
    values = values.withColumn("strip", F.round("value", 3))

    # The middle two places of an even number, twice the middle one of an odd number.
    holds = [(F.col("place") <= F.col(m)) & (F.col(m) < F.col("place") + F.col("n")) for m in ("low", "high")]
    of_group = Window.partitionBy(*group)
    strips = values.groupBy(*group, "strip").agg(F.count(F.lit(1)).alias("n"))
    strips = strips.withColumns(
        {
            "place": F.sum("n").over(of_group.orderBy("strip")) - F.col("n"),
            "total": F.sum("n").over(of_group),
        }
    )
    strips = strips.withColumns({"low": F.expr("(total - 1) div 2"), "high": F.expr("total div 2")})
    strips = strips.where(holds[0] | holds[1]).withColumn("before", F.min("place").over(of_group))
    strips = strips.select(*group, "strip", *[(F.col(m) - F.col("before")).alias(m) for m in ("low", "high")])

    near = join_dimension(values, strips.checkpoint(), [*group, "strip"], "inner", MAX_BROADCAST_STREETS)
    near = near.groupBy(*group, "low", "high", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = with_running_sum_before(near, [*group, "value"], "n", "below")
    firsts = ranked.groupBy(*group).agg(F.min("below").alias("first"))
    middles = join_dimension(ranked, firsts.checkpoint(), group, "inner", MAX_BROADCAST_STREETS)
    middles = middles.withColumn("place", F.col("below") - F.col("first"))
    middles = middles.where(holds[0] | holds[1])
    weighted = F.sum(F.col("value") * (holds[0].cast("int") + holds[1].cast("int"))) / 2
    medians = middles.groupBy(*group).agg(weighted.alias("median"))
    of = lambda axis: F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
    places = medians.groupBy("zip_code", "street").agg(of("latitude"), of("longitude"))
    return places.withColumn("street", F.nullif("street", whole))


def recover_unplaced_crashes(store: TableStore, raw: DataFrame, batch_id: str) -> DataFrame:
    """Adds the crashes of a loaded export that were dropped for lack of coordinates.

    Each is placed at the median of the stored crashes on its street in its ZIP code, or
    else in its ZIP code, which ``placed_by`` tells.  Crashes without a ZIP code, without
    stored crashes there, or on days without weather stay out."""
    accidents = store.read(ACCIDENTS)
    unplaced = link_weather(unplaced_crashes(raw, accidents), store.read(WEATHER)).where("zip_code IS NOT NULL")
    street = street_key(street_name(F.col("on_street_name"), F.col("off_street_name")))
    unplaced = unplaced.withColumn("street", street).checkpoint()
    places = median_places(accidents, unplaced, unplaced).checkpoint()
    renamed = {"latitude": "zip_latitude", "longitude": "zip_longitude"}
    by_zip = places.where("street IS NULL").drop("street").withColumnsRenamed(renamed)
    by_street = places.where("street IS NOT NULL").withColumn("placed_by", F.lit("street"))
    placed = unplaced.join(by_zip, "zip_code").join(by_street, ["zip_code", "street"], "left")
    placed = placed.withColumns(
        {
            "latitude": F.coalesce("latitude", "zip_latitude"),
            "longitude": F.coalesce("longitude", "zip_longitude"),
            "placed_by": F.coalesce("placed_by", F.lit("zip")),
        }
    )
    folder = fresh_folder(store.spark, "recovered")
    accident_rows(placed, "placed_by").write.parquet(folder)
    recovered = store.spark.read.parquet(folder)
    _, rows = store.append(ACCIDENTS, recovered, batch_id)
    print(f"accidents: {rows} crashes placed and added")
    return recovered


def recover_unplaced_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the weather feed and the export, then recovers what the load dropped."""
    store = store_over(spark, data_dir, "recovery")
    ingest_weather(store, read_table(spark, data_dir, WEATHER_READINGS), "weather_readings")
    raw = read_table(spark, data_dir, CRASH_REPORTS)
    ingest_crashes(store, raw, "crash_reports")
    return recover_unplaced_crashes(store, raw, "crash_reports-unplaced")


# --- repairs of stored crashes -----------------------------------------------------------

REPAIR_STORED_CRASHES_SQL = """
WITH repaired AS (
  SELECT a.accident_id, CAST(a.crash_datetime AS DATE) AS crash_date,
         CASE WHEN num_deaths > 0 OR num_injuries >= 3 THEN 1 ELSE 0 END AS severity,
         CASE WHEN EXISTS (SELECT 1 FROM weather_days w WHERE w.weather_id = a.weather_id
                           AND w.date = CAST(a.crash_datetime AS DATE)) THEN a.weather_id
              ELSE (SELECT min(w.weather_id) FROM weather_days w
                    WHERE w.date = CAST(a.crash_datetime AS DATE)) END AS weather_id,
         a.crash_date AS old_crash_date, a.severity AS old_severity, a.weather_id AS old_weather_id
  FROM crash_records a)
SELECT * FROM repaired
WHERE crash_date IS DISTINCT FROM old_crash_date OR severity IS DISTINCT FROM old_severity
   OR weather_id IS DISTINCT FROM old_weather_id
"""

REPAIRED = ("crash_date", "severity", "weather_id")


def repaired_crashes(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """All ``accidents`` with the date of their time, the label of their casualties, and a link
    to a weather day of that date; ``old_`` columns hold what was stored.

    A link to a day of the right date stays.  Any other becomes the lowest id of the date,
    or null if the date has no stored weather."""
    old = accidents.select("*", *[F.col(c).alias(f"old_{c}") for c in REPAIRED])
    rows = old.withColumns(
        {
            "crash_date": F.to_date("crash_datetime"),
            "severity": severity_label(F.col("num_deaths"), F.col("num_injuries")),
        }
    )
    days = weather.select(F.col("date").alias("crash_date"), "weather_id").dropna().distinct()
    lowest = days.groupBy("crash_date").agg(F.min("weather_id").alias("lowest"))
    rows = join_dimension(rows, days.withColumn("right", F.lit(True)), ["crash_date", "weather_id"], "left")
    rows = join_dimension(rows, lowest, "crash_date", "left")
    link = F.when(F.col("right"), F.col("weather_id")).otherwise(F.col("lowest"))
    return rows.withColumn("weather_id", link).select(*old.columns)


def repair_stored_crashes(store: TableStore) -> DataFrame:
    """Repairs the stored crashes and returns those in which something changed.

    No crash is added or removed, and a second run finds nothing to repair."""
    weather = store.read(WEATHER)
    wrong = ~F.struct(*REPAIRED).eqNullSafe(F.struct(*[F.col(f"old_{c}").alias(c) for c in REPAIRED]))
    folder = fresh_folder(store.spark, "repairs")
    repairs = repaired_crashes(store.read(ACCIDENTS), weather).where(wrong)
    repairs.select("accident_id", *REPAIRED, *[f"old_{c}" for c in REPAIRED]).write.parquet(folder)
    repairs = store.spark.read.parquet(folder)
    if not repairs.isEmpty():
        store.rewrite(ACCIDENTS, lambda rows: repaired_crashes(rows, weather).select(*ACCIDENTS_SCHEMA.names))
    return repairs


def repair_stored_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_stored_crashes(store_over(spark, data_dir, "repairs"))
