"""Where crashes concentrate on the map: cells with more serious crashes than chance
gives, sites where they repeat, and boroughs for crashes that came without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.operators.grid import cell_index, distance, is_located, with_cubes
from incident_analytics.operators.joins import join_dimension
from incident_analytics.plans.hotspots import write_clustered
from incident_analytics.session import fresh_folder
from incident_analytics.sources.tables import CRASH_RECORDS, read_table

_CELLS = """CAST(floor(CAST(latitude AS DECIMAL(24,12)) * 100) AS INTEGER) AS cell_lat,
         CAST(floor(CAST(longitude AS DECIMAL(24,12)) * 100) AS INTEGER) AS cell_lon"""
_LOCATED = "latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)"


# --- significance ------------------------------------------------------------------------

HOTSPOT_SIGNIFICANCE_SQL = f"""
WITH c AS (
  SELECT {_CELLS}, count(*) AS crashes, count(*) FILTER (WHERE severity = 1) AS serious
  FROM crash_records WHERE {_LOCATED} GROUP BY 1, 2),
g AS (SELECT count(*) AS n, avg(serious) AS m, stddev_pop(serious) AS s FROM c),
near AS (
  SELECT a.cell_lat, a.cell_lon, count(*) AS k, sum(b.serious) AS t
  FROM c a JOIN c b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
  GROUP BY 1, 2),
z AS (
  SELECT c.*, CASE WHEN n > 1 AND s > 0 AND n > k
    THEN (t - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) END AS z
  FROM c JOIN near USING (cell_lat, cell_lon), g)
SELECT *, coalesce(z >= 1.96, false) AS hotspot FROM z
"""


def hotspot_significance(accidents: DataFrame, threshold: float = 1.96) -> DataFrame:
    """Per cell of 0.01 degree with crashes: how far the serious crashes of the cell and
    its eight neighbours lie above what all cells would give by chance (Getis-Ord Gi*).

    ``z`` is null where it has no meaning: for one cell only, equal cells, or a cell
    whose neighbours are all the cells there are.  Each cell adds its count to its
    neighbours, so no cell is compared with all others."""
    cells = (
        accidents.where(is_located())
        .groupBy(cell_index("latitude").alias("cell_lat"), cell_index("longitude").alias("cell_lon"))
        .agg(F.count(F.lit(1)).alias("crashes"), F.count_if(F.col("severity") == 1).alias("serious"))
        .checkpoint()
    )
    n, mean, deviation = cells.agg(F.count(F.lit(1)), F.avg("serious"), F.stddev_pop("serious")).first()
    steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    near = cells.select(
        F.col("cell_lat"), "cell_lon", "serious", F.explode(steps).alias("up")
    ).select("*", F.explode(steps).alias("right"))
    near = near.groupBy(
        (F.col("cell_lat") + F.col("up")).alias("cell_lat"), (F.col("cell_lon") + F.col("right")).alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("k"), F.sum("serious").alias("t"))
    k = F.col("k").cast("double")
    spread = F.lit(deviation or 0.0) * F.sqrt((n * k - k * k) / F.lit(max(n - 1, 1)))
    z = F.when(spread > 0, (F.col("t") - k * F.lit(mean or 0.0)) / spread)
    found = cells.join(near, ["cell_lat", "cell_lon"]).select(*cells.columns, z.alias("z"))
    return found.withColumn("hotspot", F.coalesce(F.col("z") >= threshold, F.lit(False)))


def hotspot_significance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspot_significance(read_table(spark, data_dir, CRASH_RECORDS))


# --- repeated sites ------------------------------------------------------------------------

REPEAT_CRASH_SITES_SQL = f"""
WITH s AS (SELECT * FROM crash_records WHERE severity = 1 AND {_LOCATED})
SELECT a.accident_id, a.crash_datetime, count(b.accident_id) AS earlier_serious,
       max(b.crash_datetime) AS last_earlier
FROM s a LEFT JOIN s b
  ON b.crash_datetime < a.crash_datetime AND b.crash_datetime >= a.crash_datetime - INTERVAL 365 DAY
 AND 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
   + cos(radians(a.latitude)) * cos(radians(b.latitude))
   * pow(sin(radians(a.longitude - b.longitude) / 2), 2)))) <= 250
GROUP BY ALL
"""


def repeat_crash_sites(accidents: DataFrame, metres: float = 250, days: int = 365) -> DataFrame:
    """Per serious crash, the serious crashes up to ``metres`` away in the ``days`` before
    it: how many, and when the last one was.

    Crashes meet by the cube of space and the quarter of the period that they lie in, so a
    busy place is spread over many tasks by time.  Crashes of one place and minute are one
    row in the join, and count with their number."""
    serious = accidents.where((F.col("severity") == 1) & is_located())
    serious = serious.select("accident_id", "crash_datetime", "latitude", "longitude").checkpoint()
    place = ["crash_datetime", "latitude", "longitude"]
    moments = serious.groupBy(*place).agg(F.count(F.lit(1)).alias("crashes"))

    quarter = max(days // 4, 1)
    day = F.unix_date(F.to_date("crash_datetime"))
    number = lambda at: F.floor(at / quarter)
    earlier = with_cubes(moments, metres).withColumn("period", number(day))
    earlier = earlier.select("cube", "period", "crashes", *(F.col(c).alias(f"earlier_{c}") for c in place))
    periods = F.sequence(number(day - days), number(day))
    asked = with_cubes(moments.select(*place), metres, reach=True).withColumn("period", F.explode(periods))

    before = F.col("earlier_crash_datetime") < F.col("crash_datetime")
    recent = F.col("earlier_crash_datetime") >= F.col("crash_datetime") - F.expr(f"INTERVAL {days} DAY")
    near = distance(*(F.col(c) for c in ("latitude", "longitude", "earlier_latitude", "earlier_longitude"))) <= metres
    found = (
        asked.join(earlier, ["cube", "period"])
        .where(before & recent & near)
        .groupBy(*place)
        .agg(F.sum("crashes").alias("earlier_serious"), F.max("earlier_crash_datetime").alias("last_earlier"))
    )
    return serious.join(found, place, "left").select(
        "accident_id",
        "crash_datetime",
        F.coalesce("earlier_serious", F.lit(0)).cast("bigint").alias("earlier_serious"),
        "last_earlier",
    )


def repeat_crash_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lays the accidents out by severity and place, and searches the serious ones."""
    accidents = read_table(spark, data_dir, CRASH_RECORDS)
    return repeat_crash_sites(write_clustered(accidents, fresh_folder(spark, "accidents-by-place")))


# --- missing boroughs ----------------------------------------------------------------------

FILL_MISSING_BOROUGHS_SQL = f"""
WITH c AS (
  SELECT accident_id, {_CELLS}, {_LOCATED} AS located,
         nullif(upper(regexp_replace(borough, '^\\s+|\\s+$', '', 'g')), '') AS own
  FROM crash_records),
votes AS (
  SELECT cell_lat, cell_lon, own AS borough FROM c WHERE located AND own IS NOT NULL
  GROUP BY cell_lat, cell_lon, own
  QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY count(*) DESC, own) = 1)
SELECT accident_id, coalesce(own, v.borough) AS borough,
       CASE WHEN own IS NOT NULL THEN 'stored' WHEN v.borough IS NOT NULL THEN 'cell' ELSE 'none' END AS source
FROM c LEFT JOIN votes v ON located AND v.cell_lat = c.cell_lat AND v.cell_lon = c.cell_lon
"""


def fill_missing_boroughs(accidents: DataFrame) -> DataFrame:
    """Per crash its own ``borough``, in upper case and trimmed, or else that of most
    crashes in its cell of 0.01 degree, the first by name if several are as frequent.

    ``source`` tells them apart: ``stored``, ``cell`` or ``none``.  Only stored names
    vote, and crashes that could not be placed take no part."""
    own = F.upper(F.regexp_replace("borough", r"^\s+|\s+$", ""))
    crashes = accidents.select(
        "accident_id",
        F.when(own != "", own).alias("own"),
        F.when(is_located(), cell_index("latitude")).alias("cell_lat"),
        F.when(is_located(), cell_index("longitude")).alias("cell_lon"),
    )
    cell = ["cell_lat", "cell_lon"]
    votes = crashes.where("own IS NOT NULL AND cell_lat IS NOT NULL").groupBy(*cell, "own").count()
    winner = F.min(F.struct((-F.col("count")).alias("votes"), "own"))["own"]
    winners = votes.groupBy(*cell).agg(winner.alias("voted"))
    source = F.when(F.col("own").isNotNull(), "stored").when(F.col("voted").isNotNull(), "cell").otherwise("none")
    return join_dimension(crashes, winners, cell, "left").select(
        "accident_id", F.coalesce("own", "voted").alias("borough"), source.alias("source")
    )


def fill_missing_boroughs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_missing_boroughs(read_table(spark, data_dir, CRASH_RECORDS))
