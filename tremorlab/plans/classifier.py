"""A hazard classifier on station position and event date, compared with the linear logistic model.

The label is the hazard rule (larger absolute horizontal peak above 0.2).
Readings are split into training and held-out sets by distinct record_id, so
a re-delivered reading never sits on both sides. Gradient-boosted trees learn
from position, calendar month, day of year, year and hour; the baseline is a
logistic regression on position alone, the model family of the hazard
recurrence. Both are scored on the held-out readings with area under the ROC
curve, accuracy and log loss, all computed by distributed aggregates.

Trees pass over their rows hundreds of times but tell values apart only by
bin, so in a large table readings alike in all bins are counted first and
learnt as one weighted row. There are only so many such rows, however many readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import QuantileDiscretizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlab.functions.peaks import above
from tremorlab.operators.sizing import materialize
from tremorlab.plans.readings import HORIZONTAL, THRESHOLD, drop_invalid, with_peaks

POSITION_FEATURES = ("station_lat", "station_lon")
DATE_FEATURES = ("year", "month", "day_of_year", "hour")
# Features of many values, learnt by bin; as many bins as the trees tell apart.
BINNED = (*POSITION_FEATURES, "day_of_year")
BINNED_FEATURES = (*(f"{name}_bin" for name in BINNED), "year", "month", "hour")
BINS = 32
# Up to so many training readings are learnt one by one.
SINGLE_READINGS = 1_000_000
CLIP = 1e-15


def classifier_rows(records: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows with finite position and horizontals, the label, and date features (-1 where the date is invalid)."""
    rows = with_peaks(drop_invalid(records, department=False, measures=HORIZONTAL, positions=True))
    day = F.try_to_date("event_date", "yyyyMMdd")
    hour = F.substring("event_time", 1, 2).try_cast("int")
    return rows.select(
        "record_id",
        *POSITION_FEATURES,
        F.coalesce(F.year(day), F.lit(-1)).cast("double").alias("year"),
        F.coalesce(F.month(day), F.lit(-1)).cast("double").alias("month"),
        F.coalesce(F.dayofyear(day), F.lit(-1)).cast("double").alias("day_of_year"),
        F.coalesce(F.when((hour >= 0) & (hour < 24), hour), F.lit(-1)).cast("double").alias("hour"),
        above("a", threshold).cast("double").alias("label"),
    )


def split_by_record(rows: DataFrame, held_out: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Training and held-out rows; every copy of a record_id goes to the same side."""
    share = F.pmod(F.xxhash64("record_id", F.lit(seed)), F.lit(10_000)) / 10_000
    return rows.where(share >= held_out), rows.where(share < held_out)


def counted(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per distinct features and label, with the number of readings ``n``."""
    return rows.groupBy(*features, "label").agg(F.count(F.lit(1)).alias("n"))


def held_out_scores(predictions: DataFrame, model: str, n_train: int) -> DataFrame:
    """n, AUC, accuracy and log loss of one model on the held-out predictions, each standing for ``n`` readings."""
    p = vector_to_array("probability")[1]
    scored = predictions.select("label", p.alias("p"), F.col("n").cast("double").alias("weight"), "n")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label", weightCol="weight",
                                        metricName="areaUnderROC").evaluate(scored)
    clipped = F.least(F.lit(1.0 - CLIP), F.greatest(F.lit(CLIP), F.col("p")))
    loss = -(F.col("label") * F.log(clipped) + (1 - F.col("label")) * F.log(1 - clipped))
    mean = lambda value: F.sum(value * F.col("n")) / F.sum("n")
    stats = scored.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_test"),
        mean(((F.col("p") >= 0.5).cast("double") == F.col("label")).cast("double")).alias("accuracy"),
        mean(loss).alias("log_loss"),
        mean(F.col("label")).alias("positive_rate"),
    )
    return stats.select(
        F.lit(model).alias("model"), F.lit(n_train).cast("long").alias("n_train"), "n_test",
        F.lit(auc).alias("auc"), "accuracy", "log_loss", "positive_rate",
    )


def hazard_location_classifier(spark: SparkSession, records: DataFrame, threshold: float = THRESHOLD,
                               max_iter: int = 40, max_depth: int = 5, seed: int = 7) -> DataFrame:
    """Held-out quality of boosted trees on position and date against logistic regression on position."""
    rows = classifier_rows(records, threshold).persist()
    try:
        train, test = split_by_record(rows, seed=seed)
        labels = train.groupBy("label").count().collect()
        n_train = sum(row["count"] for row in labels)
        if len(labels) < 2:
            schema = ("model string, n_train bigint, n_test bigint, auc double, accuracy double, "
                      "log_loss double, positive_rate double")
            return spark.createDataFrame([], schema)
        if n_train <= SINGLE_READINGS:
            tree_features, for_trees = (*POSITION_FEATURES, *DATE_FEATURES), lambda side: side.withColumn("n", F.lit(1))
            tree_rows = for_trees(train)
        else:
            bins = QuantileDiscretizer(inputCols=list(BINNED), outputCols=[f"{name}_bin" for name in BINNED], numBuckets=BINS).fit(train)
            tree_features, for_trees = BINNED_FEATURES, lambda side: counted(bins.transform(side), BINNED_FEATURES)
            tree_rows = materialize(for_trees(train))
        by_position = lambda side: counted(side, POSITION_FEATURES)
        trees = Pipeline(stages=[
            VectorAssembler(inputCols=list(tree_features), outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol="label", weightCol="n", maxIter=max_iter, maxDepth=max_depth,
                          maxBins=BINS, subsamplingRate=0.8, seed=seed),
        ]).fit(tree_rows)
        linear = Pipeline(stages=[
            VectorAssembler(inputCols=list(POSITION_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="n", maxIter=100, regParam=0.0),
        ]).fit(materialize(by_position(train)))
        out = held_out_scores(trees.transform(for_trees(test)), "boosted_trees_position_date", n_train).unionByName(
            held_out_scores(linear.transform(by_position(test)), "logistic_position", n_train))
        return materialize(out).orderBy(F.desc("auc"))
    finally:
        rows.unpersist()
