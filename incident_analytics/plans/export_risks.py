"""What a new crash export says about risk: causes that go with serious crashes, and how far
the new crashes differ from those that the severity model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions.sql_fragments import tok
from incident_analytics.functions.text import strip
from incident_analytics.operators import features as FT
from incident_analytics.operators.ordering import with_running_sum_before
from incident_analytics.plans.crash_export import first_valid_crashes, link_weather
from incident_analytics.plans.ingest import (
    ALL_DAYS_CTE,
    CRASH_FIRSTS_CTE,
    INGEST_CRASHES_SQL,
    WEATHER,
    ingest_crashes_job,
    ingest_weather,
    store_over,
)
from incident_analytics.plans.models import FEATURE_TABLE_SQL
from incident_analytics.sources.tables import (
    CRASH_RECORDS,
    CRASH_REPORTS,
    WEATHER_READINGS,
    read_table,
)

# --- causes ----------------------------------------------------------------------------------

#: Export columns that name a cause, by the attribute they are reported as.
CAUSES = {"factor": "CONTRIBUTING_FACTOR_VEHICLE_1", "vehicle": "VEHICLE_TYPE_CODE_1"}
UNKNOWN = "UNKNOWN"


def _cause_sql(column: str) -> str:
    bare = rf"upper(regexp_replace({tok('r.' + column)}, '^\s+|\s+$', '', 'g'))"
    return f"coalesce(nullif({bare}, ''), '{UNKNOWN}')"


CRASH_CAUSE_RISKS_SQL = f"""
WITH {ALL_DAYS_CTE}, {CRASH_FIRSTS_CTE},
lines AS (SELECT DISTINCT ON (src_order) * FROM crash_reports),
crashes AS (
  SELECT cf.severity, {_cause_sql('contributing_factor_vehicle_1')} AS factor,
         {_cause_sql('vehicle_type_code_1')} AS vehicle
  FROM cf JOIN all_days d ON d.date = cf.crash_date JOIN lines r ON r.src_order = cf.src_order),
long AS (SELECT 'factor' AS attribute, factor AS value, severity FROM crashes
         UNION ALL SELECT 'vehicle', vehicle, severity FROM crashes),
c AS (SELECT attribute, value, count(*) AS n, count(*) FILTER (WHERE severity = 1) AS s
      FROM long GROUP BY ALL),
o AS (SELECT *, sum(n) OVER (PARTITION BY attribute) - n AS n2,
             sum(s) OVER (PARTITION BY attribute) - s AS s2 FROM c),
ratios AS (SELECT *, CASE WHEN s > 0 AND s2 > 0 THEN (s / n) / (s2 / n2) END AS rr,
             CASE WHEN s > 0 AND s2 > 0 THEN exp(1.96 * sqrt(1 / s - 1 / n + 1 / s2 - 1 / n2)) END AS spread
      FROM o)
SELECT attribute, value, n AS crashes, s AS serious, rr AS relative_risk, rr / spread AS low,
       rr * spread AS high
FROM ratios
"""


def cause_name(text: Column) -> Column:
    """Cause text without case and padding; missing and blank text is ``UNKNOWN``."""
    bare = F.upper(strip(text))
    return F.when(bare != "", bare).otherwise(UNKNOWN)


def cause_risks(crashes: DataFrame) -> DataFrame:
    """For each cause in the columns of ``CAUSES``: its crashes, the serious ones, and their
    share relative to that of all other crashes, with the 95% interval of this ratio.

    The ratio is null if either side has no serious crash.  An interval that holds 1 says
    that the difference may be chance."""
    causes = [
        F.struct(F.lit(name).alias("attribute"), cause_name(F.col(column.lower())).alias("value"))
        for name, column in CAUSES.items()
    ]
    counts = (
        crashes.select("severity", F.explode(F.array(*causes)).alias("cause"))
        .groupBy("cause.attribute", "cause.value")
        .agg(F.count(F.lit(1)).alias("crashes"), F.count_if(F.col("severity") == 1).alias("serious"))
        .checkpoint()
    )
    totals = counts.groupBy("attribute").agg(F.sum("crashes").alias("all"), F.sum("serious").alias("all_serious"))
    n, s = F.col("crashes"), F.col("serious")
    others, others_serious = F.col("all") - n, F.col("all_serious") - s
    known = (s > 0) & (others_serious > 0)
    ratio = F.when(known, (s / n) / (others_serious / others))
    spread = F.when(known, F.exp(1.96 * F.sqrt(1 / s - 1 / n + 1 / others_serious - 1 / others)))
    # One row for each attribute.
    return counts.join(F.broadcast(totals), "attribute").select(
        "attribute",
        "value",
        "crashes",
        "serious",
        ratio.alias("relative_risk"),
        (ratio / spread).alias("low"),
        (ratio * spread).alias("high"),
    )


def crash_cause_risks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cause risks over the crashes that a load of the export keeps."""
    store = store_over(spark, data_dir, "cause-risks")
    ingest_weather(store, read_table(spark, data_dir, WEATHER_READINGS), "weather_readings")
    firsts = first_valid_crashes(read_table(spark, data_dir, CRASH_REPORTS), more=tuple(CAUSES.values()))
    return cause_risks(link_weather(firsts, store.read(WEATHER)))


# --- drift -----------------------------------------------------------------------------------

PLACES = ("latitude", "longitude")
DISCRETE = ("hour", "day_of_week", "month", "is_weekend", "borough", "zip_code", "severity")


def _values_sql(features: tuple, kind: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS {kind}) AS value, side FROM both_sides" for f in features
    )


EXPORT_DRIFT_SQL = f"""
WITH both_sides AS (
  SELECT *, 0 AS side FROM ({FEATURE_TABLE_SQL})
  UNION ALL SELECT *, 1 FROM ({FEATURE_TABLE_SQL.replace("FROM crash_records", f"FROM ({INGEST_CRASHES_SQL})")})),
n AS (SELECT count(*) FILTER (WHERE side = 0) AS a, count(*) FILTER (WHERE side = 1) AS b FROM both_sides),
d AS (SELECT feature, value, count(*) FILTER (WHERE side = 0) AS a, count(*) FILTER (WHERE side = 1) AS b
      FROM ({_values_sql(DISCRETE, "VARCHAR")}) GROUP BY ALL),
p AS (SELECT feature, value, count(*) FILTER (WHERE side = 0) AS a, count(*) FILTER (WHERE side = 1) AS b
      FROM ({_values_sql(PLACES, "DOUBLE")}) GROUP BY ALL),
r AS (SELECT feature, sum(a) OVER w AS a, sum(b) OVER w AS b FROM p
      WINDOW w AS (PARTITION BY feature ORDER BY value))
SELECT d.feature, n.a AS stored_rows, n.b AS new_rows,
       CASE WHEN n.a > 0 AND n.b > 0 THEN sum(abs(d.a / n.a - d.b / n.b)) / 2 END AS shift,
       CAST(coalesce(sum(d.b) FILTER (WHERE d.a = 0), 0) AS BIGINT) AS unseen
FROM d, n GROUP BY d.feature, n.a, n.b
UNION ALL
SELECT r.feature, n.a, n.b, CASE WHEN n.a > 0 AND n.b > 0 THEN max(abs(r.a / n.a - r.b / n.b)) END, NULL
FROM r, n GROUP BY r.feature, n.a, n.b
"""


def feature_drift(stored: DataFrame, new: DataFrame) -> DataFrame:
    """How far the ``new`` feature rows differ from the ``stored`` ones, for each feature and
    the label: 0 when spread alike, 1 when they share no value; null when a side is empty.

    For coordinates ``shift`` is the largest gap between the shares of crashes up to a
    value, for others half the sum of the gaps between the shares of each value.  ``unseen``
    counts new crashes whose value no stored crash has (null for coordinates)."""
    sides = stored.withColumn("is_new", F.lit(0)).unionByName(new.withColumn("is_new", F.lit(1)))

    def counted(columns: tuple, kind: str) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns]
        values = sides.select("is_new", F.explode(F.array(*pairs)).alias("v"))
        return values.groupBy("v.feature", "v.value").agg(
            F.count_if(F.col("is_new") == 0).alias("a"), F.count_if(F.col("is_new") == 1).alias("b")
        )

    discrete = counted(DISCRETE, "string").checkpoint()
    sizes = discrete.where("feature = 'severity'").agg(F.sum("a"), F.sum("b")).first()
    a, b = (int(n or 0) for n in sizes)
    both = float(a) * b or None
    # Gaps times a * b are whole numbers.  Those of one feature add up to 0, so running sums
    # over both coordinates begin anew at each.
    gap = F.col("a") * F.lit(b).cast("decimal(19,0)") - F.col("b") * F.lit(a).cast("decimal(19,0)")
    gap = gap.cast("decimal(38,0)")
    unseen = F.sum(F.when(F.col("a") == 0, F.col("b")).otherwise(0))
    shares = discrete.groupBy("feature").agg((F.sum(F.abs(gap)).cast("double") / 2).alias("gap"), unseen.alias("unseen"))
    places = with_running_sum_before(counted(PLACES, "double").withColumn("own", gap), ["feature", "value"], "own", "below")
    widest = places.groupBy("feature").agg(
        F.max(F.abs(F.col("below") + F.col("own"))).cast("double").alias("gap"), F.lit(None).cast("long").alias("unseen")
    )
    names = [(f, f in DISCRETE) for f in (*PLACES, *DISCRETE)]
    features = stored.sparkSession.createDataFrame(names, "feature STRING, discrete BOOLEAN")
    return features.join(shares.unionByName(widest), "feature", "left").select(
        "feature",
        F.lit(a).cast("long").alias("stored_rows"),
        F.lit(b).cast("long").alias("new_rows"),
        (F.col("gap") / F.lit(both).cast("double")).alias("shift"),
        F.when(F.col("discrete"), F.coalesce("unseen", F.lit(0))).alias("unseen"),
    )


def export_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compares the crashes that a load of the export adds with those already stored."""
    stored = FT.feature_table(read_table(spark, data_dir, CRASH_RECORDS))
    return feature_drift(stored, FT.feature_table(ingest_crashes_job(spark, data_dir)))
