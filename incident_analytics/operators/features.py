"""Model rows and their features: time parts, the chronological split, the
training-only standardization and category indicators.

Every statistic (means, deviations, category lists, class counts) comes from
training rows only, so test rows never influence a fit.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incident_analytics.operators.ordering import with_position

NUMERIC_FEATURES = ("latitude", "longitude", "hour", "day_of_week", "month", "is_weekend")
CATEGORICAL_FEATURES = ("borough", "zip_code")
UNKNOWN = "Unknown"
TRAIN, TEST = "train", "test"


def time_features(df: DataFrame, ts: str = "crash_datetime") -> DataFrame:
    """Adds hour, day_of_week (Monday 0), month and is_weekend (Saturday or Sunday)."""
    dow = F.weekday(ts)
    return (
        df.withColumn("hour", F.hour(ts))
        .withColumn("day_of_week", dow)
        .withColumn("month", F.month(ts))
        .withColumn("is_weekend", F.when(dow.isNull(), None).otherwise(dow.isin(5, 6).cast("int")))
    )


def model_input(accidents: DataFrame, *more: str) -> DataFrame:
    """Labelled crashes with the columns the models read, and any ``more`` columns."""
    return accidents.where(F.col("severity").isNotNull()).select(
        "accident_id",
        "crash_datetime",
        "borough",
        "zip_code",
        "latitude",
        "longitude",
        "num_injuries",
        "num_deaths",
        "severity",
        *more,
    )


def feature_table(accidents: DataFrame, *more: str) -> DataFrame:
    """One row per labelled crash with a time and coordinates: location and
    time features, categories with null as ``Unknown``, and the label.
    Casualty counts define the label, so they are not features.  ``more`` columns are
    carried along."""
    rows = model_input(accidents, *more).where(
        F.col("crash_datetime").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    return time_features(rows).select(
        "accident_id",
        "crash_datetime",
        "latitude",
        "longitude",
        "hour",
        "day_of_week",
        "month",
        "is_weekend",
        F.coalesce("borough", F.lit(UNKNOWN)).alias("borough"),
        F.coalesce("zip_code", F.lit(UNKNOWN)).alias("zip_code"),
        "severity",
        *more,
    )


def chronological_split(features: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Adds ``position`` (1-based, by time then id) and ``split``: the first
    floor(train_share x n) rows are ``train``, the rest ``test``.

    Positions come from range partitioning (see ``operators.ordering``), so no
    single task sorts the whole table; the result is checkpointed because
    every model step reads it again.  Its rows are dealt out by id: along the order,
    all test rows would lie in the last partitions, and few tasks would score them."""
    n = features.count()
    cut = int(train_share * n)
    positioned = with_position(features, [F.col("crash_datetime"), F.col("accident_id")])
    split = positioned.withColumn(
        "split", F.when(F.col("position") <= cut, F.lit(TRAIN)).otherwise(F.lit(TEST))
    )
    partitions = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return split.repartition(partitions, "accident_id").checkpoint(eager=True)


def standardization_stats(train: DataFrame, columns=NUMERIC_FEATURES) -> dict[str, tuple[float, float]]:
    """(mean, population deviation) per column over training rows; a deviation
    of 0 becomes 1 so constant features stay finite."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = train.agg(*aggs).collect()[0]
    stats = {}
    for c in columns:
        m, s = row[f"{c}__m"], row[f"{c}__s"]
        stats[c] = (m if m is not None else 0.0, s if s else 1.0)
    return stats


def standardize(rows: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Adds ``<column>_z`` = (value - training mean) / training deviation."""
    out = rows
    for c, (m, s) in stats.items():
        out = out.withColumn(f"{c}_z", (F.col(c) - F.lit(m)) / F.lit(s))
    return out


def fit_category_indexers(train: DataFrame, columns=CATEGORICAL_FEATURES):
    """Per column, a StringIndexer over the distinct training values in
    ascending text order; unseen values get the extra last index."""
    models = []
    for c in columns:
        idx = StringIndexer(
            inputCol=c,
            outputCol=f"{c}_idx",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        )
        models.append(idx.fit(train))
    return models


def index_categories(rows: DataFrame, indexers) -> DataFrame:
    """Adds ``<column>_idx`` (double) for each fitted indexer."""
    out = rows
    for m in indexers:
        out = m.transform(out)
    return out


def category_slots(rows: DataFrame, indexers) -> DataFrame:
    """Adds ``<column>_slot`` = 0-based training category position, null when unseen."""
    out = index_categories(rows, indexers)
    for m in indexers:
        c = m.getInputCol()
        n = len(m.labels)
        out = out.withColumn(
            f"{c}_slot", F.when(F.col(f"{c}_idx") < n, F.col(f"{c}_idx").cast("int"))
        )
    return out


def assemble(rows: DataFrame, indexers, numeric=NUMERIC_FEATURES) -> DataFrame:
    """Adds ``features``: the z-scores of the ``numeric`` columns, then one indicator per
    training borough, then one per training ZIP, then those of further indexers.  The indexers' extra unseen slot is the one the
    encoder drops, so unseen values give all zeros."""
    indexed = index_categories(rows, indexers)
    cats = [m.getInputCol() for m in indexers]
    enc = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in cats],
        outputCols=[f"{c}_vec" for c in cats],
        dropLast=True,
        handleInvalid="error",
    )
    encoded = enc.fit(indexed).transform(indexed)
    va = VectorAssembler(
        inputCols=[f"{c}_z" for c in numeric] + [f"{c}_vec" for c in cats],
        outputCol="features",
    )
    return va.transform(encoded)


def feature_names(indexers, numeric=NUMERIC_FEATURES) -> list[str]:
    names = [f"{c}_z" for c in numeric]
    for m in indexers:
        names += [f"{m.getInputCol()}={label}" for label in m.labels]
    return names


def class_weights(train: DataFrame, label: str = "severity") -> DataFrame:
    """Per class present in training: its rows and weight n / (2 x rows), which
    makes the weighted class totals equal."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # At most one row per class, so the whole-table window is a handful of rows.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        label, "rows", (total.cast("double") / (F.lit(2.0) * F.col("rows"))).alias("weight")
    )
