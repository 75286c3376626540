"""Logistic model on two features: gradient sums, full-batch descent and the exact optimum.

Training rows are first compacted to one row per distinct (features, label)
with a weight, using a partial aggregate. Every gradient is then a weighted
sum over that compact table, which holds one row per distinct station
position rather than one per reading, and is saved once to the shared
checkpoint folder so the steps never re-read the source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremorlab.functions.peaks import logistic
from tremorlab.operators.sizing import BROADCAST_MAX_ROWS, broadcast_if_small, materialize

HISTORY_SCHEMA = T.StructType([
    T.StructField("iteration", T.IntegerType(), False),
    T.StructField("grad0", T.DoubleType(), True),
    T.StructField("grad1", T.DoubleType(), True),
    T.StructField("grad2", T.DoubleType(), True),
    T.StructField("beta0", T.DoubleType(), True),
    T.StructField("beta1", T.DoubleType(), True),
    T.StructField("beta2", T.DoubleType(), True),
])


def compact_training_set(df: DataFrame, x1: str, x2: str, label: str, keys: Sequence[str] = ()) -> DataFrame:
    """One row per distinct (keys, x1, x2, label) with its row count ``w``, saved to the checkpoint folder."""
    compact = df.groupBy(*keys, F.col(x1).alias("x1"), F.col(x2).alias("x2"), F.col(label).alias("y")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    return materialize(compact)


def linear_score(b0: Column, b1: Column, b2: Column, x1: Column | None = None, x2: Column | None = None) -> Column:
    """z = b0 + b1·x1 + b2·x2."""
    x1 = F.col("x1") if x1 is None else x1
    x2 = F.col("x2") if x2 is None else x2
    return b0 + b1 * x1 + b2 * x2


def gradient_exprs(p: Column, weight: Column | None = None) -> list[Column]:
    """Summed gradient of the log loss: Σ w·(p − y)·(1, x1, x2), 0 for no rows."""
    w = F.col("w") if weight is None else weight
    err = w * (p - F.col("y"))
    return [
        F.coalesce(F.sum(err), F.lit(0.0)).alias("grad0"),
        F.coalesce(F.sum(err * F.col("x1")), F.lit(0.0)).alias("grad1"),
        F.coalesce(F.sum(err * F.col("x2")), F.lit(0.0)).alias("grad2"),
    ]


def logistic_gradient(compact: DataFrame, beta: Sequence[float], scale: float = 1.0) -> tuple[float, float, float]:
    """The summed gradient (times ``scale``) at one coefficient vector; one row reaches the driver."""
    b = [F.lit(float(v)) for v in beta]
    p = logistic(linear_score(*b))
    row = compact.agg(*gradient_exprs(p)).first()
    return (row["grad0"] * scale, row["grad1"] * scale, row["grad2"] * scale)


def logistic_descent(spark: SparkSession, compact: DataFrame, iterations: int = 20, learning_rate: float = 0.05,
            start: Sequence[float] = (0.0, 0.0, 0.0), first_iteration: int = 1, average: bool = False) -> DataFrame:
    """Full-batch gradient descent β ← β − rate·g, one history row per step.

    g is the summed gradient, or the mean gradient with ``average``. Each row
    holds the gradient at the step's starting coefficients and the
    coefficients after the update. No scaling, penalty or stopping test.
    """
    scale = 1.0
    if average:
        total = compact.agg(F.sum("w")).first()[0] or 0.0
        scale = 1.0 / total if total > 0 else 0.0
    beta = [float(v) for v in start]
    rows = []
    for step in range(first_iteration, iterations + 1):
        g = logistic_gradient(compact, beta, scale)
        beta = [b - learning_rate * gi for b, gi in zip(beta, g)]
        rows.append((step, g[0], g[1], g[2], beta[0], beta[1], beta[2]))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def descent_by_group(compact: DataFrame, keys: Sequence[str], iterations: int = 20,
                     learning_rate: float = 0.05) -> DataFrame:
    """The same recurrence run separately for every group, all groups in one pass per step.

    The per-group coefficients are a table of one row per group, joined to
    the compact rows and saved each step to cut lineage. Its size is the
    number of groups, the same at every step, so it is measured once: small
    enough, it is broadcast; otherwise the join shuffles.
    """
    keys = list(keys)
    beta = materialize(compact.select(*keys).distinct().select(
        *keys, F.lit(0.0).alias("beta0"), F.lit(0.0).alias("beta1"), F.lit(0.0).alias("beta2")
    ))
    small = beta.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    steps = []
    for step in range(1, iterations + 1):
        side = F.broadcast(beta) if small else beta
        joined = compact.join(side, keys)
        p = logistic(linear_score(F.col("beta0"), F.col("beta1"), F.col("beta2")))
        grads = joined.groupBy(*keys, "beta0", "beta1", "beta2").agg(*gradient_exprs(p))
        new = grads.select(
            *keys,
            F.lit(step).alias("iteration"),
            "grad0", "grad1", "grad2",
            (F.col("beta0") - learning_rate * F.col("grad0")).alias("beta0"),
            (F.col("beta1") - learning_rate * F.col("grad1")).alias("beta1"),
            (F.col("beta2") - learning_rate * F.col("grad2")).alias("beta2"),
        )
        new = materialize(new)
        steps.append(new)
        beta = new.select(*keys, "beta0", "beta1", "beta2")
    history = steps[0]
    for s in steps[1:]:
        history = history.unionByName(s)
    return history


def standardize(compact: DataFrame) -> tuple[DataFrame, tuple[float, float, float, float]]:
    """Replace x1, x2 by (x − mean) / population sd over the weighted rows; 0 where sd is 0."""
    stats = compact.agg(
        F.sum("w").alias("n"),
        (F.sum(F.col("w") * F.col("x1")) / F.sum("w")).alias("m1"),
        (F.sum(F.col("w") * F.col("x2")) / F.sum("w")).alias("m2"),
    ).first()
    if not stats["n"]:
        return compact, (0.0, 1.0, 0.0, 1.0)
    m1, m2 = stats["m1"], stats["m2"]
    var = compact.agg(
        (F.sum(F.col("w") * (F.col("x1") - m1) ** 2) / F.sum("w")).alias("v1"),
        (F.sum(F.col("w") * (F.col("x2") - m2) ** 2) / F.sum("w")).alias("v2"),
    ).first()
    s1, s2 = float(np.sqrt(var["v1"])), float(np.sqrt(var["v2"]))

    def z(col: str, m: float, s: float) -> Column:
        return (F.col(col) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)

    scaled = compact.select(z("x1", m1, s1).alias("x1"), z("x2", m2, s2).alias("x2"), "y", "w")
    return scaled, (m1, s1, m2, s2)


def mean_log_loss_expr(z: Column) -> Column:
    """Stable per-row log loss: log(1 + e^z) − y·z, weighted by w (summed by the caller)."""
    softplus = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
    return F.col("w") * (softplus - F.col("y") * z)


# Scores of standardized positions that differ by less than this count as equal.
SCORE_TOLERANCE = 1e-10


def labels_separable(scaled: DataFrame) -> bool:
    """Whether some line has the rows of label 1 on one side and those of label 0 on the other.

    Rows on the line itself may have both labels as long as some row is off
    it; the logistic loss has no finite minimizer then either. That all
    positions lie on one line doesn't count by itself. Both labels must occur.

    A direction fails if some row of label 1 scores below a row of label 0;
    the step between the worst such pair rules out half of all directions.
    Each round tests the two ends and the middle of the range that is left in
    one aggregate, which at least halves the range.
    """
    def extremes(directions: np.ndarray) -> list:
        aggs = []
        for u in directions:
            row = F.struct((float(u[0]) * F.col("x1") + float(u[1]) * F.col("x2")).alias("score"), "x1", "x2")
            one, zero = F.when(F.col("y") == 1, row), F.when(F.col("y") == 0, row)
            aggs += [F.min(one), F.max(one), F.min(zero), F.max(zero)]
        found = scaled.agg(*[a.alias(f"row{i}") for i, a in enumerate(aggs)]).first()
        return [found[i:i + 4] for i in range(0, len(aggs), 4)]

    steps, directions = np.zeros((0, 2)), np.eye(2)
    for _ in range(40):
        failed = []
        for lowest_one, highest_one, lowest_zero, highest_zero in extremes(directions):
            if lowest_one["score"] < highest_zero["score"] - SCORE_TOLERANCE:
                step = np.array([lowest_one["x1"] - highest_zero["x1"], lowest_one["x2"] - highest_zero["x2"]])
                failed.append(step / np.linalg.norm(step))
            elif highest_one["score"] - lowest_zero["score"] > SCORE_TOLERANCE:
                return True
        if not failed or len(directions) == 1:
            return False
        steps = np.vstack([steps, *failed])
        across = np.column_stack([-steps[:, 1], steps[:, 0]])
        ends = np.array([u for u in np.vstack([across, -across]) if (steps @ u >= -SCORE_TOLERANCE).all()])
        if not len(ends):
            return False
        pair = np.array([ends[0], ends[np.argmin(ends @ ends[0])]])
        middle = pair.sum(axis=0)
        if np.linalg.norm(middle) <= SCORE_TOLERANCE:
            middle = steps.sum(axis=0)
        length = np.linalg.norm(middle)
        if np.linalg.norm(pair[0] - pair[1]) <= SCORE_TOLERANCE:
            directions = pair[:1]
        else:
            directions = np.vstack([pair, middle / length]) if length > SCORE_TOLERANCE else pair
    return False


def newton_optimum(compact: DataFrame, max_iter: int = 100, tol: float = 1e-12) -> dict:
    """Maximum-likelihood coefficients by Newton's method on standardized features.

    Returns beta0..beta2 on the original scale, the mean log loss and n. The
    coefficients are None when the labels are all equal or separable: the loss
    has no finite minimizer then, and the value it tends to is returned.
    Positions that all lie on one line have many minimizers; the one with the
    smallest coefficients is returned. Each iteration aggregates the gradient
    and the 3×3 Hessian over the compact table; only those 9 numbers reach the
    driver.
    """
    totals = compact.agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col("y")).alias("pos")).first()
    n = totals["n"] or 0.0
    pos = totals["pos"] or 0.0
    result = {"beta0": None, "beta1": None, "beta2": None, "mean_log_loss": None, "n": int(n)}
    if n == 0:
        return result
    if pos == 0 or pos == n:
        return result | {"mean_log_loss": 0.0}
    scaled, (m1, s1, m2, s2) = standardize(compact)
    scaled = materialize(scaled)
    separable = labels_separable(scaled)
    b = np.zeros(3)

    def loss_at(v: np.ndarray) -> float:
        z = linear_score(*[F.lit(float(c)) for c in v])
        return scaled.agg(F.sum(mean_log_loss_expr(z))).first()[0] / n

    current = loss_at(b)
    for _ in range(max_iter):
        z = linear_score(*[F.lit(float(c)) for c in b])
        p = logistic(z)
        wv = F.col("w") * p * (F.lit(1.0) - p)
        x = [F.lit(1.0), F.col("x1"), F.col("x2")]
        aggs = [F.sum(F.col("w") * (p - F.col("y")) * xi) for xi in x]
        aggs += [F.sum(wv * x[i] * x[j]) for i in range(3) for j in range(i, 3)]
        row = scaled.agg(*aggs).first()
        g = np.array(row[:3], dtype=float)
        H = np.zeros((3, 3))
        H[np.triu_indices(3)] = row[3:]
        H += np.triu(H, 1).T
        step = np.linalg.lstsq(H, g, rcond=1e-13)[0]
        t = 1.0
        while True:
            cand = b - t * step
            new = loss_at(cand)
            if new <= current + 1e-15 or t < 1e-8:
                break
            t /= 2
        gained = current - new
        b, moved, current = cand, float(np.max(np.abs(t * step))), new
        if moved < tol * (1.0 + float(np.max(np.abs(b)))) or (separable and gained < 1e-9):
            break
    result["mean_log_loss"] = float(current)
    if separable:
        return result
    beta1 = b[1] / s1 if s1 > 0 else 0.0
    beta2 = b[2] / s2 if s2 > 0 else 0.0
    result.update(
        beta0=float(b[0] - beta1 * m1 - beta2 * m2), beta1=float(beta1), beta2=float(beta2)
    )
    return result


# Score ranges per group for the AUC's running counts.
AUC_BUCKETS = 256


def grouped_auc(per_score: DataFrame, keys: Sequence[str], score: str, positives: str, negatives: str,
                buckets: int = AUC_BUCKETS) -> DataFrame:
    """Area under the ROC curve per group from counts per distinct score, ties counting one half.

    ``per_score`` holds one row per group and distinct score with the
    (weighted) positive and negative counts at that score. AUC = Σ pos ·
    (negatives below + ½ negatives at the score) / (P · N). The running count
    of negatives is split in two: each group's scores are cut into
    ``buckets`` ranges at approximate quantiles (cut points are a monotone
    rule, so every score of a range is above all scores of earlier ranges),
    totals per range are accumulated over the small range table, and the
    within-range running counts use windows partitioned by group and range.
    No group's scores are sorted in one task.
    """
    keys = list(keys)
    cuts = per_score.groupBy(*keys).agg(
        F.percentile_approx(score, [i / buckets for i in range(1, buckets)], 4 * buckets).alias("_cuts")
    )
    ranged = per_score.join(broadcast_if_small(cuts), keys).withColumn(
        "_range", F.size(F.filter("_cuts", lambda c: c < F.col(score)))
    ).drop("_cuts")
    totals = ranged.groupBy(*keys, "_range").agg(F.sum(negatives).alias("_range_neg"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_neg_before", F.coalesce(F.sum("_range_neg").over(earlier), F.lit(0.0)))
    within = Window.partitionBy(*keys, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    below = ranged.join(totals.drop("_range_neg"), [*keys, "_range"]).withColumn(
        "_below", F.col("_neg_before") + F.coalesce(F.sum(negatives).over(within), F.lit(0.0))
    )
    return below.groupBy(*keys).agg(
        (F.sum(F.col(positives) * (F.col("_below") + 0.5 * F.col(negatives)))
         / (F.sum(positives) * F.sum(negatives))).alias("auc"),
        F.sum(positives).alias("_p"),
        F.sum(negatives).alias("_q"),
    ).select(*keys, F.when((F.col("_p") > 0) & (F.col("_q") > 0), F.col("auc")).alias("auc"))
