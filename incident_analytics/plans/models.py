"""Severity models: feature jobs, the class-balanced logistic regression and
random forest, and their evaluation on the chronologically later 20%.

The fitting itself is MLlib (distributed L-BFGS and tree induction); what
reaches the driver is bounded by the model, not the data: six means and
deviations, the category lists, the class counts and the coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_analytics.operators import features as FT
from incident_analytics.operators.joins import join_dimension
from incident_analytics.operators.metrics import class_report, confusion_counts
from incident_analytics.sources.tables import CRASH_RECORDS, WEATHER_DAYS, read_table

MINIMUM_TRAINING_ROWS = 5_000
RANDOM_STATE = 42
METRIC_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("support", T.LongType()),
    ]
)


def _accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CRASH_RECORDS)


# --- feature jobs ------------------------------------------------------------------------

MODEL_INPUT_SQL = """
SELECT accident_id, crash_datetime, borough, zip_code, latitude, longitude,
       num_injuries, num_deaths, severity
FROM crash_records WHERE severity IS NOT NULL
"""


def model_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.model_input(_accidents(spark, data_dir))


TIME_FEATURES_SQL = """
SELECT accident_id, CAST(hour(crash_datetime) AS INTEGER) AS hour,
       CAST(isodow(crash_datetime) - 1 AS INTEGER) AS day_of_week,
       CAST(month(crash_datetime) AS INTEGER) AS month,
       CAST(CASE WHEN crash_datetime IS NULL THEN NULL
                 WHEN isodow(crash_datetime) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM crash_records
"""


def time_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.time_features(_accidents(spark, data_dir)).select(
        "accident_id", "hour", "day_of_week", "month", "is_weekend"
    )


_FEATURES_CTE = """features AS (
  SELECT accident_id, crash_datetime, latitude, longitude,
         CAST(hour(crash_datetime) AS INTEGER) AS hour,
         CAST(isodow(crash_datetime) - 1 AS INTEGER) AS day_of_week,
         CAST(month(crash_datetime) AS INTEGER) AS month,
         CAST(CASE WHEN isodow(crash_datetime) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         coalesce(borough, 'Unknown') AS borough, coalesce(zip_code, 'Unknown') AS zip_code,
         severity
  FROM crash_records
  WHERE severity IS NOT NULL AND crash_datetime IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL)"""

FEATURE_TABLE_SQL = f"WITH {_FEATURES_CTE} SELECT * FROM features"


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.feature_table(_accidents(spark, data_dir))


CHECK_TRAINING_SIZE_SQL = f"""
WITH {_FEATURES_CTE}
SELECT count(*) AS rows, CAST(5000 AS BIGINT) AS minimum_rows, count(*) >= 5000 AS train
FROM features
"""


def check_training_size(features: DataFrame, minimum_rows: int = MINIMUM_TRAINING_ROWS) -> DataFrame:
    """One row: model rows, the minimum, and whether training goes ahead.
    Below the minimum a message is printed and training is skipped."""
    rows = features.count()
    train = rows >= minimum_rows
    if not train:
        print(
            f"Training skipped: {rows} labelled crashes, {minimum_rows} needed."
        )
    schema = "rows BIGINT, minimum_rows BIGINT, train BOOLEAN"
    return features.sparkSession.createDataFrame([(rows, minimum_rows, train)], schema)


def check_training_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_training_size(FT.feature_table(_accidents(spark, data_dir)))


_SPLIT_CTE = f"""{_FEATURES_CTE},
ordered AS (
  SELECT *, row_number() OVER (ORDER BY crash_datetime, accident_id) AS position,
         count(*) OVER () AS n FROM features),
split AS (
  SELECT *, CASE WHEN position <= CAST(floor(0.8 * n) AS BIGINT) THEN 'train' ELSE 'test' END
    AS split FROM ordered)"""

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {_SPLIT_CTE}
SELECT accident_id, crash_datetime, position, split FROM split
"""


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their position and split (checkpointed)."""
    return FT.chronological_split(FT.feature_table(_accidents(spark, data_dir)))


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(spark, data_dir).select("accident_id", "crash_datetime", "position", "split")


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == FT.TRAIN)


STANDARDIZE_SQL = f"""
WITH {_SPLIT_CTE},
st AS (
  SELECT avg(latitude) AS m1, stddev_pop(latitude) AS s1, avg(longitude) AS m2,
         stddev_pop(longitude) AS s2, avg(hour) AS m3, stddev_pop(hour) AS s3,
         avg(day_of_week) AS m4, stddev_pop(day_of_week) AS s4, avg(month) AS m5,
         stddev_pop(month) AS s5, avg(is_weekend) AS m6, stddev_pop(is_weekend) AS s6
  FROM split WHERE split = 'train')
SELECT accident_id, split,
       (latitude - m1) / CASE WHEN s1 = 0 THEN 1 ELSE s1 END AS latitude_z,
       (longitude - m2) / CASE WHEN s2 = 0 THEN 1 ELSE s2 END AS longitude_z,
       (hour - m3) / CASE WHEN s3 = 0 THEN 1 ELSE s3 END AS hour_z,
       (day_of_week - m4) / CASE WHEN s4 = 0 THEN 1 ELSE s4 END AS day_of_week_z,
       (month - m5) / CASE WHEN s5 = 0 THEN 1 ELSE s5 END AS month_z,
       (is_weekend - m6) / CASE WHEN s6 = 0 THEN 1 ELSE s6 END AS is_weekend_z
FROM split, st
"""


def standardize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_rows(spark, data_dir)
    z = FT.standardize(rows, FT.standardization_stats(_train(rows)))
    return z.select("accident_id", "split", *[f"{c}_z" for c in FT.NUMERIC_FEATURES])


ONE_HOT_CATEGORIES_SQL = f"""
WITH {_SPLIT_CTE},
b AS (SELECT borough, CAST(row_number() OVER (ORDER BY borough) - 1 AS INTEGER) AS slot
      FROM (SELECT DISTINCT borough FROM split WHERE split = 'train')),
z AS (SELECT zip_code, CAST(row_number() OVER (ORDER BY zip_code) - 1 AS INTEGER) AS slot
      FROM (SELECT DISTINCT zip_code FROM split WHERE split = 'train'))
SELECT s.accident_id, s.split, b.slot AS borough_slot, z.slot AS zip_slot
FROM split s LEFT JOIN b ON s.borough = b.borough LEFT JOIN z ON s.zip_code = z.zip_code
"""


def one_hot_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = model_rows(spark, data_dir)
    slots = FT.category_slots(rows, FT.fit_category_indexers(_train(rows)))
    return slots.select(
        "accident_id", "split", F.col("borough_slot"), F.col("zip_code_slot").alias("zip_slot")
    )


@dataclass
class PreparedRows:
    """Assembled model rows plus what was learned from the training rows."""

    rows: DataFrame
    names: list[str]


def prepare(rows: DataFrame, measures: tuple = (), categories: tuple = ()) -> PreparedRows:
    """Standardize, index and assemble every row using training statistics only.

    ``measures`` and ``categories`` are columns to use beside the usual features.  A
    measure that is null gets 0 after scaling, which is the training mean."""
    train = _train(rows)
    numeric = (*FT.NUMERIC_FEATURES, *measures)
    scaled = FT.standardize(rows, FT.standardization_stats(train, numeric))
    if measures:
        scaled = scaled.fillna(0.0, [f"{c}_z" for c in measures])
    indexers = FT.fit_category_indexers(train, (*FT.CATEGORICAL_FEATURES, *categories))
    assembled = FT.assemble(scaled, indexers, numeric)
    weights = FT.class_weights(train)
    weighted = assembled.join(
        F.broadcast(weights.select("severity", "weight")), "severity", "left"
    ).withColumn("label", F.col("severity").cast("double"))
    return PreparedRows(weighted, FT.feature_names(indexers, numeric))


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare(model_rows(spark, data_dir))
    return prepared.rows.select(
        "accident_id", "split", vector_to_array("features").alias("features"), "severity"
    )


BALANCED_WEIGHTS_SQL = f"""
WITH {_SPLIT_CTE},
c AS (SELECT severity, count(*) AS rows FROM split WHERE split = 'train' GROUP BY severity)
SELECT severity, rows, (sum(rows) OVER ()) / (2.0 * rows) AS weight FROM c
"""


def balanced_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.class_weights(_train(model_rows(spark, data_dir)))


# --- models --------------------------------------------------------------------------------

# Training rows per partition for the iterative fits.  Every solver iteration
# is one pass over all partitions, so partitions are sized by rows rather
# than left at the shuffle width: a small training set runs as one task per
# iteration, a large one spreads over as many tasks as it needs.
ROWS_PER_FIT_PARTITION = 100_000
# A pass over the rows for a forest costs as much as one pass for each of its trees, so
# its rows are dealt out evenly to all cores, but not to partitions below the smaller size.
ROWS_PER_FOREST_PARTITION = 100_000
FEWEST_ROWS_PER_FOREST_PARTITION = 10_000


def forest_partitions(rows: int, cores: int) -> int:
    """How many partitions a forest learns from.  In every pass each partition sends its
    statistics of all growing nodes, so more partitions than cores only add to the work."""
    most = -(-rows // FEWEST_ROWS_PER_FOREST_PARTITION)
    return max(1, -(-rows // ROWS_PER_FOREST_PARTITION), min(most, cores))


def _training_set(
    prepared: PreparedRows, max_rows: int | None = None, deal: bool = False
) -> tuple[DataFrame, float]:
    """The persisted training vectors, labels and weights, partitioned for
    the fits, and their total weight.  ``max_rows`` thins them out to about that many;
    ``deal`` deals them evenly to the partitions of a forest."""
    train = _train(prepared.rows)
    if max_rows is not None and (found := train.count()) > max_rows:
        place = F.pmod(F.xxhash64("accident_id"), F.lit(1 << 30))
        train = train.where(place < int(max_rows / found * (1 << 30)))
    train = train.select("features", "label", "weight")
    rows, total_weight = train.agg(F.count(F.lit(1)), F.sum("weight")).collect()[0]
    wanted = max(1, -(-rows // ROWS_PER_FIT_PARTITION))
    if deal:
        cores = train.sparkSession.sparkContext.defaultParallelism
        train = train.repartition(forest_partitions(rows, cores))
    elif wanted < train.rdd.getNumPartitions():
        # Merges neighbouring partitions without a shuffle.
        train = train.coalesce(wanted)
    return train.persist(), total_weight


def fit_logistic(prepared: PreparedRows, max_iter: int = 1000, tol: float = 1e-8) -> LogisticRegressionModel:
    """Class-balanced logistic regression with an L2 penalty of strength C = 1.

    MLlib minimizes (1 / sum w) x sum w_i loss_i + regParam / 2 x |coef|^2, so
    regParam = 1 / sum w gives the C = 1 objective sum w_i loss_i + |coef|^2 / 2
    (intercept unpenalized).  Features are already standardized, so MLlib's
    own standardization is switched off to keep the penalty on these scales."""
    train, total_weight = _training_set(prepared)
    try:
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            maxIter=max_iter,
            tol=tol,
            regParam=1.0 / total_weight,
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            family="binomial",
        )
        return lr.fit(train)
    finally:
        train.unpersist()


def fit_forest(
    prepared: PreparedRows,
    num_trees: int = 200,
    max_depth: int = 30,
    seed: int = RANDOM_STATE,
    node_memory_mb: int = 256,
    max_training_rows: int = 1_000_000,
) -> RandomForestClassificationModel:
    """Class-balanced random forest: bootstrap samples, Gini splits, about the
    square root of the features tried per split, balanced class weights.

    Trees grow one group of nodes per pass over the data.  Each row keeps the
    id of its current node in every tree (checkpointed to the shared folder
    every ten passes), so the trees are not shipped to the tasks on every
    pass.  The rows are dealt evenly to all cores; each task holds up to
    ``node_memory_mb`` of split statistics; more lets a pass grow more nodes.
    None of this changes how a tree learns.

    Full-depth trees grow with their training rows, and the driver holds them all.
    So the forest learns from about ``max_training_rows`` of the training crashes,
    chosen by a hash of their id; with fewer it learns from all."""
    train, _ = _training_set(prepared, max_training_rows, deal=True)
    try:
        rf = RandomForestClassifier(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            numTrees=num_trees,
            maxDepth=max_depth,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            bootstrap=True,
            seed=seed,
            cacheNodeIds=True,
            checkpointInterval=10,
            maxMemoryInMB=node_memory_mb,
        )
        return rf.fit(train)
    finally:
        train.unpersist()


def score(model, prepared: PreparedRows) -> DataFrame:
    """Test rows with the stored label, class-1 probability and 0/1 prediction."""
    test = prepared.rows.where(F.col("split") == FT.TEST)
    p1 = vector_to_array(F.col("probability")).getItem(1)
    return model.transform(test).select(
        "accident_id",
        "severity",
        p1.alias("probability"),
        F.when(p1 > 0.5, 1).otherwise(0).alias("predicted"),
    )


def coefficients(model: LogisticRegressionModel, names: list[str], spark: SparkSession) -> DataFrame:
    """One row per vector position with its feature name, plus the intercept."""
    coefs = model.coefficients.toArray().tolist()
    rows = [(i, names[i], float(v)) for i, v in enumerate(coefs)]
    rows.append((None, "intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "position INT, feature STRING, coefficient DOUBLE")


def fit_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare(model_rows(spark, data_dir))
    return coefficients(fit_logistic(prepared), prepared.names, spark)


def predict_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare(model_rows(spark, data_dir))
    return score(fit_logistic(prepared), prepared)


def fit_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare(model_rows(spark, data_dir))
    return score(fit_forest(prepared), prepared)


def confusion_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare(model_rows(spark, data_dir))
    return confusion_counts(score(fit_logistic(prepared), prepared))


def class_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare(model_rows(spark, data_dir))
    return class_report(confusion_counts(score(fit_logistic(prepared), prepared)), places=3)


MAJORITY_BASELINE_METRICS_SQL = f"""
WITH {_SPLIT_CTE},
t AS (SELECT count(*) FILTER (WHERE severity = 0) AS n0, count(*) FILTER (WHERE severity = 1) AS n1
      FROM split WHERE split = 'test'),
m AS (SELECT n0, n1, n0 + n1 AS n,
             CASE WHEN n0 + n1 > 0 THEN n0 / (n0 + n1) ELSE 0 END AS p0,
             CASE WHEN n0 > 0 THEN 1.0 ELSE 0.0 END AS r0 FROM t),
f AS (SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0 FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, n0 AS support FROM f
UNION ALL SELECT '1', 0.0, 0.0, 0.0, n1 FROM f
UNION ALL SELECT 'macro avg', p0 / 2, r0 / 2, f0 / 2, n FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n > 0 THEN p0 * n0 / n ELSE 0 END,
                 CASE WHEN n > 0 THEN r0 * n0 / n ELSE 0 END,
                 CASE WHEN n > 0 THEN f0 * n0 / n ELSE 0 END, n FROM f
UNION ALL SELECT 'accuracy', p0, p0, p0, n FROM f
"""


def majority_baseline_metrics(rows: DataFrame) -> DataFrame:
    """The unrounded report of calling every test crash minor."""
    test = rows.where(F.col("split") == FT.TEST).withColumn("predicted", F.lit(0))
    return class_report(confusion_counts(test), places=None)


def majority_baseline_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return majority_baseline_metrics(model_rows(spark, data_dir))


def _class1(model_name: str, report: DataFrame) -> DataFrame:
    return report.where(F.col("label") == "1").select(
        F.lit(model_name).alias("model"),
        F.round("precision", 3).alias("precision"),
        F.round("recall", 3).alias("recall"),
    )


def compare_models(logistic_scores: DataFrame, forest_scores: DataFrame) -> DataFrame:
    """Class-1 precision and recall of both models, side by side."""
    lr = _class1("logistic", class_report(confusion_counts(logistic_scores), places=None))
    rf = _class1("forest", class_report(confusion_counts(forest_scores), places=None))
    return lr.unionByName(rf)


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare(model_rows(spark, data_dir))
    return compare_models(
        score(fit_logistic(prepared), prepared), score(fit_forest(prepared), prepared)
    )


def severity_experiment(
    accidents: DataFrame,
    minimum_rows: int = MINIMUM_TRAINING_ROWS,
    num_trees: int = 200,
    max_depth: int = 30,
) -> DataFrame:
    """Trains both models on the earliest 80% and reports both on the rest; each
    model's confusion matrix, zero cells included, is printed.

    Below ``minimum_rows`` model rows nothing is trained: a message is printed
    and the report is empty."""
    spark = accidents.sparkSession
    features = FT.feature_table(accidents)
    decision = check_training_size(features, minimum_rows).collect()[0]
    if not decision["train"]:
        return spark.createDataFrame([], METRIC_SCHEMA)
    prepared = prepare(FT.chronological_split(features))
    prepared.rows.persist()
    try:
        reports = []
        for name, model in (
            ("logistic", fit_logistic(prepared)),
            ("forest", fit_forest(prepared, num_trees=num_trees, max_depth=max_depth)),
        ):
            confusion = confusion_counts(score(model, prepared)).checkpoint(eager=True)
            print(f"{name}: {[tuple(r) for r in confusion.collect()]}")
            reports.append(
                class_report(confusion, places=3).select(F.lit(name).alias("model"), "*")
            )
        return reports[0].unionByName(reports[1])
    finally:
        prepared.rows.unpersist()


def severity_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return severity_experiment(_accidents(spark, data_dir))


# --- weather as a feature ----------------------------------------------------------------

WEATHER_MEASURES = ("temp_max", "temp_min", "precipitation")
WEATHER_CATEGORIES = ("weather_description",)

# The part of the experiment that does not depend on what the models learn.
WEATHER_EXPERIMENT_ROWS_SQL = f"""
WITH {_SPLIT_CTE}
SELECT f.features, m.model, a.actual, p.predicted,
       (SELECT count(*) FROM split WHERE split = 'test' AND severity = a.actual) AS actual_rows
FROM (VALUES ('base'), ('weather')) f(features), (VALUES ('logistic'), ('forest')) m(model),
     (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
WHERE (SELECT count(*) FROM split) >= 5000
"""


def with_day_weather(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """``rows`` with the measures and description of the weather day they link to.

    Rows that link to no stored day stay, with null measures and ``Unknown``.  If several
    days share an id, the smallest values count, so no row is repeated."""
    columns = (*WEATHER_MEASURES, *WEATHER_CATEGORIES)
    days = weather.groupBy("weather_id").agg(F.min(F.struct(*columns)).alias("day"))
    joined = join_dimension(rows, days, "weather_id", "left").select("*", "day.*").drop("day")
    return joined.fillna(FT.UNKNOWN, list(WEATHER_CATEGORIES))


def weather_model_experiment(
    accidents: DataFrame,
    weather: DataFrame,
    minimum_rows: int = MINIMUM_TRAINING_ROWS,
    num_trees: int = 200,
    max_depth: int = 30,
) -> DataFrame:
    """Does the day's weather help to predict severity?  Both models, trained with and
    without it on the same crashes, and their confusion counts on the same later 20%.

    ``actual_rows`` is the number of test crashes of the row's actual class.  With fewer
    than ``minimum_rows`` crashes a message is printed and there are no rows."""
    rows = with_day_weather(FT.feature_table(accidents, "weather_id"), weather)
    if not check_training_size(rows, minimum_rows).first()["train"]:
        schema = "features STRING, model STRING, actual INT, predicted INT, crashes BIGINT, actual_rows BIGINT"
        return accidents.sparkSession.createDataFrame([], schema)
    split = FT.chronological_split(rows)
    counts = []
    for features, columns in (("base", ()), ("weather", (WEATHER_MEASURES, WEATHER_CATEGORIES))):
        prepared = prepare(split, *columns)
        for name, model in (
            ("logistic", fit_logistic(prepared)),
            ("forest", fit_forest(prepared, num_trees=num_trees, max_depth=max_depth)),
        ):
            found = confusion_counts(score(model, prepared)).withColumnRenamed("count", "crashes")
            counts.append(found.select(F.lit(features).alias("features"), F.lit(name).alias("model"), "*").checkpoint())
    same_class = Window.partitionBy("features", "model", "actual")
    return reduce(DataFrame.unionByName, counts).withColumn("actual_rows", F.sum("crashes").over(same_class))


def weather_model_experiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_model_experiment(_accidents(spark, data_dir), read_table(spark, data_dir, WEATHER_DAYS))


# --- threshold curve and forest importances ------------------------------------------

# Probability thresholds of the curve: 0.05 to 0.95 in steps of 0.05.
CURVE_THRESHOLDS = tuple(round(k / 20, 2) for k in range(1, 20))


def _ratio_or_zero(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))


def threshold_curve(scored: DataFrame, thresholds=CURVE_THRESHOLDS) -> DataFrame:
    """Precision and recall of the serious class when a crash is called
    serious above each probability threshold (``probability > t``, the rule
    that gives ``predicted`` at 0.5).

    All thresholds are counted in one aggregation over the scored rows, so
    each task reduces its rows to two counters per threshold before anything
    is shuffled.  Precision is 0 where nothing is called serious and recall
    is 0 where no test crash is serious."""
    p, actual = F.col("probability"), F.col("severity") == 1
    counts = []
    for i, t in enumerate(thresholds):
        counts += [
            F.count_if(p > F.lit(t)).alias(f"called_{i}"),
            F.count_if((p > F.lit(t)) & actual).alias(f"hit_{i}"),
        ]
    totals = scored.agg(F.count_if(actual).alias("actual_serious"), *counts)
    per_threshold = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).cast("double").alias("threshold"),
                    F.col(f"called_{i}").alias("predicted_serious"),
                    F.col(f"hit_{i}").alias("true_positives"),
                )
                for i, t in enumerate(thresholds)
            ]
        )
    )
    rows = totals.select("actual_serious", per_threshold.alias("c")).select(
        "c.threshold", "c.predicted_serious", "c.true_positives", "actual_serious"
    )
    return rows.select(
        "threshold",
        "predicted_serious",
        "true_positives",
        "actual_serious",
        _ratio_or_zero("true_positives", "predicted_serious").alias("precision"),
        _ratio_or_zero("true_positives", "actual_serious").alias("recall"),
    ).orderBy("threshold")


def model_threshold_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare(model_rows(spark, data_dir))
    return threshold_curve(score(fit_logistic(prepared), prepared))


def feature_importances(
    model: RandomForestClassificationModel, names: list[str], spark: SparkSession
) -> DataFrame:
    """One row per vector position: its feature name and the forest's
    impurity-based importance (the importances sum to 1), largest first.
    The vector has one entry per feature, so its size is set by the
    training categories, not by the number of rows."""
    values = model.featureImportances.toArray().tolist()
    rows = [(i, names[i], float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "position INT, feature STRING, importance DOUBLE"
    ).orderBy(F.desc("importance"), "position")


def forest_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare(model_rows(spark, data_dir))
    return feature_importances(fit_forest(prepared), prepared.names, spark)


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Per equal-width band of predicted probability (band 0 is [0, 1/bins),
    the last band includes 1): test crashes, their mean predicted
    probability and the observed serious share.

    Class weights push the balanced model's probabilities above the true
    serious rate; this table shows by how much.  One grouped aggregation with
    partial counts before the shuffle, at most ``bins`` groups."""
    band = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    g = scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.avg("probability").alias("mean_probability"),
        F.count_if(F.col("severity") == 1).alias("serious"),
    )
    return g.select(
        "band",
        (F.col("band") / F.lit(float(bins))).alias("lower"),
        ((F.col("band") + 1) / F.lit(float(bins))).alias("upper"),
        "crashes",
        "mean_probability",
        (F.col("serious") / F.col("crashes")).alias("observed_serious_share"),
    ).orderBy("band")


def model_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepare(model_rows(spark, data_dir))
    return calibration(score(fit_logistic(prepared), prepared))
