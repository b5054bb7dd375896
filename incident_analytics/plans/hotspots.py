"""Spatial hotspots, the clustered table layout, and the combined report jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.plans import models, reports
from incident_analytics.plans.ingest import ACCIDENTS, INGEST_CRASHES_SQL, load_everything, store_over
from incident_analytics.session import fresh_folder
from incident_analytics.sources.store import TableStore
from incident_analytics.sources.tables import (
    ACCIDENTS_SCHEMA,
    CRASH_RECORDS,
    CRASH_REPORTS,
    WEATHER_READINGS,
    conform,
    read_table,
)


def _accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CRASH_RECORDS)


def kmeans_serious_hotspots(accidents: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """Centres of ``k`` clusters of serious-crash coordinates, with each
    cluster's crash count and mean distance (in degrees) to its centre.
    Placements at exactly (0, 0) are failed geocodes and are left out."""
    serious = accidents.where(
        (F.col("severity") == 1)
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    ).select("latitude", "longitude")
    points = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="point").transform(serious)
    points = points.persist()
    try:
        model = KMeans(k=k, seed=seed, featuresCol="point", predictionCol="cluster", maxIter=50).fit(
            points
        )
        centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
        assigned = model.transform(points)
        centre_df = points.sparkSession.createDataFrame(
            centres, "cluster INT, center_latitude DOUBLE, center_longitude DOUBLE"
        )
        stats = assigned.join(F.broadcast(centre_df), "cluster").groupBy(
            "cluster", "center_latitude", "center_longitude"
        ).agg(
            F.count(F.lit(1)).alias("crashes"),
            F.avg(
                F.sqrt(
                    (F.col("latitude") - F.col("center_latitude")) ** 2
                    + (F.col("longitude") - F.col("center_longitude")) ** 2
                )
            ).alias("mean_distance"),
        )
        return stats.orderBy(F.desc("crashes"), "cluster").checkpoint(eager=True)
    finally:
        points.unpersist()


def kmeans_serious_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_serious_hotspots(_accidents(spark, data_dir))


# Cells of a hundredth of a degree, about a kilometre, keep neighbouring crashes together.
CELLS_PER_DEGREE = 100


def write_clustered(accidents: DataFrame, path: str, num_partitions: int | None = None) -> DataFrame:
    """Writes the accidents table laid out for data skipping and reads it back,
    with the added column ``crash_year``.

    Crash year and severity are folders, so filters on them read no other
    folder (``crashes_between`` filters by date and year together).  Within
    these, rows are ordered by borough, month, location cell and time, so that
    Parquet's min/max statistics let filters on borough and date or on
    coordinates skip row groups.  This replaces secondary indexes, which
    Parquet does not have."""
    spark = accidents.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [
        F.col("crash_year"),
        F.col("severity"),
        F.col("borough"),
        F.month("crash_date"),
        F.floor(F.col("latitude") * CELLS_PER_DEGREE),
        F.floor(F.col("longitude") * CELLS_PER_DEGREE),
        F.col("crash_datetime"),
    ]
    rows = conform(accidents, ACCIDENTS_SCHEMA).withColumn("crash_year", F.year("crash_date"))
    laid_out = rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
    laid_out.write.mode("errorifexists").partitionBy("crash_year", "severity").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def crashes_between(clustered: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The crashes of a clustered table from ``first`` to ``last``, both included;
    only the folders of these years are read."""
    return clustered.where(
        F.col("crash_year").between(first.year, last.year) & F.col("crash_date").between(first, last)
    )


def write_clustered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_clustered(_accidents(spark, data_dir), fresh_folder(spark, "accidents-clustered"))


WRITE_CLUSTERED_SQL = "SELECT *, CAST(year(crash_date) AS INTEGER) AS crash_year FROM crash_records"

HOTSPOT_REPORTS = {
    "borough_hour_hotspots": reports.borough_hour_hotspots,
    "borough_severity": reports.borough_severity,
    "weekday_severity": reports.weekday_severity,
    "zip_hotspots": reports.zip_hotspots,
    "monthly_trend": reports.monthly_trend,
}
_REPORTS_SQL = {
    "borough_hour_hotspots": reports.BOROUGH_HOUR_HOTSPOTS_SQL,
    "borough_severity": reports.BOROUGH_SEVERITY_SQL,
    "weekday_severity": reports.WEEKDAY_SEVERITY_SQL,
    "zip_hotspots": reports.ZIP_HOTSPOTS_SQL,
    "monthly_trend": reports.MONTHLY_TREND_SQL,
}


def hotspot_reports(accidents: DataFrame, out_dir: str) -> DataFrame:
    """Runs the five hotspot reports over the accidents table, each reading only
    the columns it needs, writes each result set below ``out_dir``, and lists
    them with their row counts."""
    rows = []
    for name, report in HOTSPOT_REPORTS.items():
        path = f"{out_dir}/{name}"
        report(accidents).write.mode("errorifexists").parquet(path)
        rows.append((name, path))
    spark = accidents.sparkSession
    listed = None
    for name, path in rows:
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), "rows", F.lit(path).alias("path")
        )
        listed = part if listed is None else listed.unionByName(part)
    return listed


def hotspot_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspot_reports(_accidents(spark, data_dir), fresh_folder(spark, "hotspot-reports"))


LOAD_AND_REPORT_SQL = f"""
WITH accidents AS (SELECT * FROM crash_records UNION ALL SELECT * FROM ({INGEST_CRASHES_SQL})),
results AS (
  {" UNION ALL ".join(
      f"SELECT '{name}' AS report, total_accidents, serious_accidents FROM ({sql})"
      for name, sql in _REPORTS_SQL.items()
  ).replace("crash_records", "accidents")})
SELECT n.report, count(r.report) AS report_rows,
       CAST(coalesce(sum(total_accidents), 0) AS BIGINT) AS total_accidents,
       CAST(coalesce(sum(serious_accidents), 0) AS BIGINT) AS serious_accidents
FROM (SELECT unnest({list(_REPORTS_SQL)}) AS report) n LEFT JOIN results r ON r.report = n.report
GROUP BY n.report
"""


def load_and_report(
    store: TableStore, feed: DataFrame, raw: DataFrame, batch_id: str, out_dir: str
) -> DataFrame:
    """From raw files to findings: loads the weather feed and the crash export, then writes
    the five hotspot reports over all stored crashes below ``out_dir``.

    Returns each report's number of rows and the crashes that they add up to."""
    load_everything(store, feed, raw, batch_id)
    hotspot_reports(store.read(ACCIDENTS), out_dir)
    totals = ("total_accidents", "serious_accidents")
    return reduce(
        DataFrame.unionByName,
        [
            store.spark.read.parquet(f"{out_dir}/{name}").agg(
                F.count(F.lit(1)).alias("report_rows"),
                *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in totals],
            ).select(F.lit(name).alias("report"), "report_rows", *totals)
            for name in HOTSPOT_REPORTS
        ],
    )


def load_and_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_and_report(
        store_over(spark, data_dir, "load-and-report"),
        read_table(spark, data_dir, WEATHER_READINGS),
        read_table(spark, data_dir, CRASH_REPORTS),
        "initial",
        fresh_folder(spark, "hotspot-reports"),
    )


def figure_data(accidents: DataFrame, num_trees: int = 200, max_depth: int = 30) -> DataFrame:
    """The data behind the three charts, in long form (chart, category,
    measure, value): crashes per hour, serious rate per borough, and class-1
    precision and recall of both models on the test rows."""
    chart_rows = reports.chart_input(accidents)
    hourly = reports.hourly_counts(chart_rows).select(
        F.lit("hourly_accidents").alias("chart"),
        F.col("hour").cast("string").alias("category"),
        F.lit("count").alias("measure"),
        F.col("count").cast("double").alias("value"),
    )
    rate = reports.borough_serious_rate(chart_rows).select(
        F.lit("borough_severity").alias("chart"),
        F.col("borough").alias("category"),
        F.lit("serious_rate").alias("measure"),
        F.col("serious_rate").alias("value"),
    )
    prepared = models.prepare(models.FT.chronological_split(models.FT.feature_table(accidents)))
    compared = models.compare_models(
        models.score(models.fit_logistic(prepared), prepared),
        models.score(models.fit_forest(prepared, num_trees=num_trees, max_depth=max_depth), prepared),
    )
    perf = compared.select(
        F.lit("model_performance").alias("chart"),
        F.col("model").alias("category"),
        F.explode(
            F.array(
                F.struct(F.lit("precision").alias("m"), F.col("precision").alias("v")),
                F.struct(F.lit("recall").alias("m"), F.col("recall").alias("v")),
            )
        ).alias("e"),
    ).select("chart", "category", F.col("e.m").alias("measure"), F.col("e.v").alias("value"))
    return hourly.unionByName(rate).unionByName(perf)


def figure_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return figure_data(_accidents(spark, data_dir))
