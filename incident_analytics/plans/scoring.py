"""A severity model that outlives its run: fitted with its preprocessing, stored, and
loaded again to score crashes; and a yearly test of how well it holds up."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.operators import features as FT
from incident_analytics.operators.ordering import with_running_sum_before
from incident_analytics.plans.ingest import ingest_crashes_job
from incident_analytics.plans.models import (
    MINIMUM_TRAINING_ROWS,
    PreparedRows,
    check_training_size,
    fit_logistic,
)
from incident_analytics.session import fresh_folder
from incident_analytics.sources.tables import CRASH_RECORDS, read_table


def fit_severity_model(rows: DataFrame) -> PipelineModel:
    """The class-balanced logistic model of all feature ``rows``, as one pipeline from the
    columns of ``feature_table`` to a probability.

    Means, deviations, categories and class weights come from the same rows.  A category
    that they do not have gets no indicator."""
    scales = ", ".join(
        f"({c} - {mean!r}D) / {deviation!r}D AS {c}_z"
        for c, (mean, deviation) in FT.standardization_stats(rows).items()
    )
    indexers = FT.fit_category_indexers(rows)
    indexed = FT.index_categories(rows, indexers)
    columns = [m.getInputCol() for m in indexers]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in columns], outputCols=[f"{c}_vec" for c in columns], dropLast=True
    ).fit(indexed)
    assembler = VectorAssembler(
        inputCols=[f"{c}_z" for c in FT.NUMERIC_FEATURES] + [f"{c}_vec" for c in columns], outputCol="features"
    )
    steps = [SQLTransformer(statement=f"SELECT *, {scales} FROM __THIS__"), *indexers, encoder, assembler]
    weights = F.broadcast(FT.class_weights(rows).select("severity", "weight"))
    weighted = PipelineModel(steps).transform(rows).join(weights, "severity")
    weighted = weighted.select(
        "features", "weight", F.col("severity").cast("double").alias("label"), F.lit(FT.TRAIN).alias("split")
    )
    return PipelineModel([*steps, fit_logistic(PreparedRows(weighted, FT.feature_names(indexers)))])


def score_crashes(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The probability of serious for each of the feature ``rows``, and the class above 0.5."""
    probability = vector_to_array(F.col("probability")).getItem(1)
    return model.transform(rows).select(
        "accident_id",
        "severity",
        probability.alias("probability"),
        F.when(probability > 0.5, 1).otherwise(0).alias("predicted"),
    )


def train_and_store(accidents: DataFrame, folder: str, minimum_rows: int = MINIMUM_TRAINING_ROWS) -> bool:
    """Fits the model on all labelled ``accidents`` and stores it in ``folder``.  With fewer
    than ``minimum_rows`` of them it says so, stores nothing and returns false."""
    rows = FT.feature_table(accidents).checkpoint()
    if not check_training_size(rows, minimum_rows).first()["train"]:
        return False
    fit_severity_model(rows).save(folder)
    return True


def score_new_crashes(accidents: DataFrame, new: DataFrame, folder: str) -> DataFrame:
    """Scores the ``new`` crashes with a model of the stored ``accidents``, which is kept in
    ``folder`` and loaded from there; no rows if there are too few to train on."""
    rows = FT.feature_table(new)
    if not train_and_store(accidents, folder):
        return rows.select(
            "accident_id", "severity", F.lit(0.0).alias("probability"), F.lit(0).alias("predicted")
        ).limit(0)
    return score_crashes(PipelineModel.load(folder), rows)


def score_new_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the crashes that a load of the export adds."""
    accidents = read_table(spark, data_dir, CRASH_RECORDS)
    return score_new_crashes(accidents, ingest_crashes_job(spark, data_dir), fresh_folder(spark, "severity-model"))


def yearly_metrics(scored: DataFrame) -> DataFrame:
    """Per ``year``: precision and recall of the serious class (0 where undefined), and the
    chance that a serious crash scores above a minor one (null if a class is missing).

    Crashes of equal score count half.  Crashes are grouped by score first, and the minor
    ones below each score come from running sums over ranges, so no task sorts a year."""
    is_serious, called = F.col("severity") == 1, F.col("predicted") == 1
    groups = scored.groupBy("year", "probability").agg(
        F.count_if(is_serious).alias("serious"),
        F.count_if(~is_serious).alias("minor"),
        F.count_if(is_serious & called).alias("hits"),
        F.count_if(called).alias("calls"),
    )
    ranked = with_running_sum_before(groups, ["year", "probability"], "minor", "below")
    # The running sums begin before the year; its lowest one is what earlier years hold.
    above = F.sum(F.col("serious") * (F.col("below") + F.col("minor") / 2.0))
    by_year = ranked.groupBy("year").agg(
        above.alias("above"), F.min("below").alias("earlier"),
        *(F.sum(c).alias(c) for c in ("serious", "minor", "hits", "calls")),
    )
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    pairs = F.col("serious").cast("double") * F.col("minor")
    return by_year.select(
        "year",
        ratio(F.col("hits"), F.col("calls")).alias("precision"),
        ratio(F.col("hits"), F.col("serious")).alias("recall"),
        F.try_divide(F.col("above") - F.col("serious") * F.col("earlier"), pairs).alias("auc"),
    )


def yearly_backtest(accidents: DataFrame, minimum_rows: int = MINIMUM_TRAINING_ROWS) -> DataFrame:
    """For each year but the first: how well a model of all earlier years does on it.

    A year is not tested if the years before have fewer than ``minimum_rows`` crashes or
    only one class.  Later years never influence a row."""
    rows = FT.feature_table(accidents).withColumn("year", F.year("crash_datetime")).checkpoint()
    sizes = rows.groupBy("year").agg(F.count(F.lit(1)), F.count_if(F.col("severity") == 1))
    found, scored = [], []
    train_rows = train_serious = 0
    for year, test_rows, serious in sorted(map(tuple, sizes.collect())):
        trained = train_rows >= minimum_rows and 0 < train_serious < train_rows
        if train_rows:
            found.append((year, train_rows, test_rows, serious, trained))
        if trained:
            model = fit_severity_model(rows.where(F.col("year") < year))
            scores = score_crashes(model, rows.where(F.col("year") == year))
            scored.append(scores.withColumn("year", F.lit(year)))
        train_rows, train_serious = train_rows + test_rows, train_serious + serious
    spark = accidents.sparkSession
    years = spark.createDataFrame(
        found, "year INT, train_rows BIGINT, test_rows BIGINT, serious BIGINT, trained BOOLEAN"
    )
    if not scored:
        nothing = F.lit(None).cast("double")
        return years.withColumns({c: nothing for c in ("precision", "recall", "auc")})
    metrics = yearly_metrics(reduce(DataFrame.unionByName, scored).checkpoint())
    return years.join(F.broadcast(metrics), "year", "left")


def yearly_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_backtest(read_table(spark, data_dir, CRASH_RECORDS))
