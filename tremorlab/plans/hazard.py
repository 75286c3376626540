"""The logistic hazard model on station position: training, scoring and evaluation.

label = 1 when the larger absolute horizontal component is strictly above the
threshold. The recurrence of ``hazard_model`` is plain full-batch descent on
the summed gradient with unscaled coordinates; it need not converge, and is
kept as the plain recurrence. ``hazard_model_averaged`` and
``hazard_logistic_optimum`` are the usable fits.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremorlab.functions.peaks import above, logistic
from tremorlab.functions.text import finite
from tremorlab.operators.logistic import (
    compact_training_set,
    logistic_descent,
    grouped_auc,
    descent_by_group,
    gradient_exprs,
    linear_score,
    newton_optimum,
    standardize,
)
from tremorlab.operators.sizing import broadcast_if_small
from tremorlab.plans.readings import HORIZONTAL, THRESHOLD, drop_invalid, with_peaks
from tremorlab.sources.models import latest_coefficients, read_history, write_history

ITERATIONS = 20
LEARNING_RATE = 0.05
CLIP = 1e-15


def training_rows(records: DataFrame, threshold: float = THRESHOLD, department: bool = False) -> DataFrame:
    """Rows with finite position and horizontals, with the 0/1 hazard label."""
    rows = with_peaks(drop_invalid(records, department=department, measures=HORIZONTAL, positions=True))
    return rows.withColumn("label", above("a", threshold))


def compact_rows(records: DataFrame, threshold: float = THRESHOLD, keys: tuple[str, ...] = ()) -> DataFrame:
    """Training rows compacted to distinct (keys, lat, lon, label) with weights."""
    rows = training_rows(records, threshold, department=bool(keys))
    return compact_training_set(rows, "station_lat", "station_lon", "label", keys)


def hazard_model(spark: SparkSession, records: DataFrame, history_path: str | None = None,
                 threshold: float = THRESHOLD, iterations: int = ITERATIONS,
                 learning_rate: float = LEARNING_RATE) -> DataFrame:
    """Twenty full-batch steps from β = 0; the history is saved (replacing an earlier run) and returned."""
    history = logistic_descent(spark, compact_rows(records, threshold), iterations, learning_rate)
    if history_path is None:
        return history
    write_history(history, history_path)
    return read_history(spark, history_path).orderBy("iteration")


def hazard_model_resume(spark: SparkSession, records: DataFrame, coefs: DataFrame, model_id: str,
                        history_path: str, iterations: int = ITERATIONS, threshold: float = THRESHOLD) -> DataFrame:
    """Continue a stopped run from its last saved step up to ``iterations``; returns the new steps.

    The run's saved history (``coefs``, one row per saved step holding the
    coefficients and the gradient at them) is written to ``history_path``
    extended with the new steps: earlier steps unchanged, a step saved twice
    kept once (its latest save), and the last new step without a gradient.
    """
    run = coefs.where(F.col("model_id") == model_id)
    last = latest_coefficients(run).first()
    if last is None:
        raise ValueError(f"no saved coefficients for run {model_id!r}")
    rate = last["learning_rate"]
    new = logistic_descent(spark, compact_rows(records, threshold), iterations, rate,
                  (last["beta0"], last["beta1"], last["beta2"]), first_iteration=last["iteration"] + 1)
    fields = [f.name for f in coefs.schema.fields if f.name not in ("model_id", "iteration", "saved_at")]
    kept = run.groupBy("model_id", "iteration").agg(F.max(F.struct("saved_at", *fields)).alias("_s"))
    old = kept.select("model_id", "iteration", *[F.col(f"_s.{c}").alias(c) for c in ("saved_at", *fields)])
    following = Window.orderBy("iteration")
    extension = new.select(
        F.lit(model_id).alias("model_id"),
        "iteration",
        F.lit(rate).alias("learning_rate"),
        "beta0", "beta1", "beta2",
        *[F.lead(f"grad{i}").over(following).alias(f"grad{i}") for i in range(3)],
        F.current_timestamp().alias("saved_at"),
    )
    old.unionByName(extension).coalesce(1).write.mode("errorifexists").parquet(history_path)
    return new.orderBy("iteration")


def hazard_model_by_department(records: DataFrame, threshold: float = THRESHOLD, iterations: int = ITERATIONS,
                               learning_rate: float = LEARNING_RATE) -> DataFrame:
    """The same recurrence run separately for each department, all departments in one pass per step."""
    compact = compact_rows(records, threshold, keys=("department",))
    history = descent_by_group(compact, ["department"], iterations, learning_rate)
    return history.select("department", "iteration", "grad0", "grad1", "grad2", "beta0", "beta1", "beta2").orderBy(
        "department", "iteration"
    )


def hazard_model_averaged(spark: SparkSession, records: DataFrame, threshold: float = THRESHOLD,
                          iterations: int = ITERATIONS, learning_rate: float = LEARNING_RATE) -> DataFrame:
    """Descent with the mean gradient on standardized coordinates (the standardized scale is reported)."""
    scaled, _ = standardize(compact_rows(records, threshold))
    return logistic_descent(spark, scaled, iterations, learning_rate, average=True).orderBy("iteration")


def hazard_logistic_optimum(spark: SparkSession, records: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Maximum-likelihood coefficients, their mean log loss and n; NULL coefficients when none is finite."""
    fit = newton_optimum(compact_rows(records, threshold))
    schema = "beta0 double, beta1 double, beta2 double, mean_log_loss double, n bigint"
    return spark.createDataFrame(
        [(fit["beta0"], fit["beta1"], fit["beta2"], fit["mean_log_loss"], fit["n"])], schema
    )


def latest_model_coefs(coefs: DataFrame) -> DataFrame:
    """The latest saved coefficients of every run."""
    return latest_coefficients(coefs).orderBy("model_id")


# Saved runs scored per pass over the training rows; more runs take more passes.
MODELS_PER_PASS = 50


def run_chunks(coefs: DataFrame, size: int = MODELS_PER_PASS) -> Iterator[list]:
    """Latest coefficients of every run, in model_id order, ``size`` runs at a time.

    The runs are streamed to the driver one partition at a time, so it holds
    at most a chunk and a partition of run rows, whatever the number of runs.
    """
    latest = latest_coefficients(coefs).orderBy("model_id")
    chunk: list = []
    for run in latest.toLocalIterator():
        chunk.append(run)
        if len(chunk) == size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _run_scores(runs: list) -> Column:
    """Array column of (model_id, iteration, z) for each training row, one element per run."""
    return F.array(*[
        F.struct(
            F.lit(r["model_id"]).alias("model_id"),
            F.lit(r["iteration"]).alias("iteration"),
            linear_score(F.lit(float(r["beta0"])), F.lit(float(r["beta1"])), F.lit(float(r["beta2"]))).alias("z"),
        )
        for r in runs
    ])


def logistic_gradient_at(spark: SparkSession, records: DataFrame, coefs: DataFrame,
                         threshold: float = THRESHOLD) -> DataFrame:
    """Summed gradient of every run at its latest saved coefficients, with the row count.

    Each chunk of runs is one aggregate over the compact training rows (three
    sums per run); its single result row is spread into one row per run, and
    the chunks are unioned, so no result passes through the driver.
    """
    compact = compact_rows(records, threshold)
    schema = "model_id string, iteration int, grad0 double, grad1 double, grad2 double, n bigint"
    parts = []
    for chunk in run_chunks(coefs):
        aggs = [F.coalesce(F.sum("w"), F.lit(0.0)).cast("long").alias("n")]
        for i, r in enumerate(chunk):
            z = linear_score(F.lit(float(r["beta0"])), F.lit(float(r["beta1"])), F.lit(float(r["beta2"])))
            aggs += [c.alias(f"_g{i}_{k}") for k, c in enumerate(gradient_exprs(logistic(z)))]
        per_run = F.explode(F.array(*[
            F.struct(
                F.lit(r["model_id"]).alias("model_id"),
                F.lit(r["iteration"]).cast("int").alias("iteration"),
                *[F.col(f"_g{i}_{k}").alias(f"grad{k}") for k in range(3)],
            )
            for i, r in enumerate(chunk)
        ])).alias("_r")
        parts.append(compact.agg(*aggs).select(per_run, "n").select("_r.*", "n"))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("model_id")


def hazard_scores(records: DataFrame, coefs: DataFrame, model_id: str, threshold: float = THRESHOLD) -> DataFrame:
    """Probability of a hazardous peak for each reading with a finite position, under one saved run."""
    last = latest_coefficients(coefs.where(F.col("model_id") == model_id)).first()
    if last is None:
        raise ValueError(f"no saved coefficients for run {model_id!r}")
    return score_readings(records, (last["beta0"], last["beta1"], last["beta2"]), threshold)


def score_readings(records: DataFrame, beta: tuple[float, float, float], threshold: float = THRESHOLD) -> DataFrame:
    """record_id, probability and hazard label (NULL when a horizontal is missing or not finite)."""
    rows = records.where(finite("station_lat") & finite("station_lon"))
    b = [F.lit(float(v)) for v in beta]
    p = logistic(linear_score(*b, F.col("station_lat"), F.col("station_lon")))
    label = F.when(finite("acc_ns") & finite("acc_ew"),
                   above(F.greatest(F.abs("acc_ns"), F.abs("acc_ew")), threshold))
    return rows.select("record_id", p.alias("probability"), label.alias("label"))


def readings_with_model_in_force(records: DataFrame, coefs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score each reading with the coefficients saved last before it was loaded, so forecasts face readings they couldn't know.

    Every saved row is in force from just after ``saved_at`` until the next one is saved; of several saved at
    one moment the greatest counts. Readings loaded before any was saved keep their row, with NULL scores.

    Each day of loading first gets the coefficients in force on it, so a reading
    meets only those of its own day, however many were ever saved.
    """
    betas = ["beta0", "beta1", "beta2"]
    saved = coefs.groupBy("saved_at").agg(F.max(F.struct("model_id", "iteration", *betas)).alias("model"))
    saved = saved.withColumn("until", F.lead("saved_at").over(Window.orderBy("saved_at")))
    rows = records.withColumn("day", F.date_trunc("day", "ingest_ts"))
    started = F.col("saved_at") < F.col("day") + F.expr("INTERVAL 1 DAY")
    daily = rows.select("day").distinct().join(broadcast_if_small(saved), started & (F.col("until").isNull() | (F.col("until") >= F.col("day"))))
    in_force = (F.col("saved_at") < F.col("ingest_ts")) & (F.col("until").isNull() | (F.col("ingest_ts") <= F.col("until")))
    scored = rows.alias("r").join(daily.alias("d"), (F.col("r.day") == F.col("d.day")) & in_force, "left")
    z = linear_score(*[F.col(f"model.{b}") for b in betas], F.col("station_lat"), F.col("station_lon"))
    valid = lambda names: finite(names[0]) & finite(names[1])
    return with_peaks(scored).select(
        "record_id", "model.model_id", "model.iteration", F.when(valid(("station_lat", "station_lon")), logistic(z)).alias("probability"),
        F.when(valid(HORIZONTAL), above("a", threshold)).alias("label"))


def hazard_model_evaluation(spark: SparkSession, records: DataFrame, coefs: DataFrame,
                            threshold: float = THRESHOLD) -> DataFrame:
    """Log loss, accuracy and AUC of every run's latest coefficients on the readings.

    Each compact training row is scored by every run (a generated array, one
    element per run). AUC comes from positive and negative counts per distinct
    probability and a running count of negatives in probability order
    (``grouped_auc``), so no pairs of rows are formed.
    """
    compact = compact_rows(records, threshold)
    results = []
    for chunk in run_chunks(coefs):
        scored = compact.select("w", "y", F.explode(_run_scores(chunk)).alias("_m")).select(
            "w", "y", "_m.model_id", logistic(F.col("_m.z")).alias("p")
        )
        clipped = F.least(F.lit(1.0 - CLIP), F.greatest(F.lit(CLIP), F.col("p")))
        loss_row = -F.col("w") * (F.col("y") * F.log(clipped) + (1 - F.col("y")) * F.log(1 - clipped))
        correct = F.col("w") * ((F.col("p") >= 0.5).cast("int") == F.col("y")).cast("double")
        summary = scored.groupBy("model_id").agg(
            F.sum("w").alias("_n"),
            F.sum(F.col("w") * F.col("y")).alias("_pos"),
            F.sum(loss_row).alias("_loss"),
            F.sum(correct).alias("_correct"),
        )
        per_p = scored.groupBy("model_id", "p").agg(
            F.sum(F.col("w") * F.col("y")).alias("_pp"), F.sum(F.col("w") * (1 - F.col("y"))).alias("_np")
        )
        auc = grouped_auc(per_p, ["model_id"], "p", "_pp", "_np").withColumnRenamed("auc", "_auc")
        names = spark.createDataFrame([(r["model_id"],) for r in chunk], "model_id string")
        results.append(names.join(summary, "model_id", "left").join(auc, "model_id", "left"))
    if not results:
        schema = "model_id string, n bigint, positives bigint, mean_log_loss double, accuracy double, auc double"
        return spark.createDataFrame([], schema)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    n = F.coalesce(F.col("_n"), F.lit(0.0))
    pos = F.coalesce(F.col("_pos"), F.lit(0.0))
    neg = n - pos
    return out.select(
        "model_id",
        n.cast("long").alias("n"),
        pos.cast("long").alias("positives"),
        F.try_divide(F.col("_loss"), n).alias("mean_log_loss"),
        F.try_divide(F.col("_correct"), n).alias("accuracy"),
        F.when((pos > 0) & (neg > 0), F.col("_auc")).alias("auc"),
    ).orderBy("model_id")


# Equivalent SQL (DuckDB, over views named accel_records and model_coefs). The descent is a
# recursive query whose step joins the training rows and sums the gradient at the step's coefficients.

TRAINING_ROWS_SQL = r"""
SELECT station_lat AS lat, station_lon AS lon,
       CASE WHEN greatest(abs(acc_ns), abs(acc_ew)) > 0.2 THEN 1.0 ELSE 0.0 END AS y
FROM accel_records
WHERE isfinite(station_lat) AND isfinite(station_lon) AND isfinite(acc_ns) AND isfinite(acc_ew)
"""

HAZARD_MODEL_SQL = r"""
WITH RECURSIVE rows AS (""" + TRAINING_ROWS_SQL + r"""),
steps(iteration, grad0, grad1, grad2, beta0, beta1, beta2) AS (
  SELECT 0, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE),
         CAST(0 AS DOUBLE)
  UNION ALL
  SELECT s.iteration + 1, g.g0, g.g1, g.g2, s.beta0 - 0.05 * g.g0, s.beta1 - 0.05 * g.g1, s.beta2 - 0.05 * g.g2
  FROM steps s,
       LATERAL (SELECT coalesce(sum(e), 0) AS g0, coalesce(sum(e * lat), 0) AS g1, coalesce(sum(e * lon), 0) AS g2
                FROM (SELECT 1 / (1 + exp(-(s.beta0 + s.beta1 * lat + s.beta2 * lon))) - y AS e, lat, lon
                      FROM rows)) g
  WHERE s.iteration < 20)
SELECT CAST(iteration AS INTEGER) AS iteration, grad0, grad1, grad2, beta0, beta1, beta2
FROM steps
WHERE iteration >= 1
ORDER BY iteration
"""

LATEST_MODEL_COEFS_SQL = r"""
SELECT model_id, iteration, learning_rate, beta0, beta1, beta2
FROM (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY iteration DESC, saved_at DESC) AS r
      FROM model_coefs)
WHERE r = 1
ORDER BY model_id
"""

LOGISTIC_GRADIENT_AT_SQL = r"""
WITH latest AS (""" + LATEST_MODEL_COEFS_SQL + r""")
SELECT m.model_id, m.iteration,
       coalesce(sum(1 / (1 + exp(-(m.beta0 + m.beta1 * r.lat + m.beta2 * r.lon))) - r.y), 0) AS grad0,
       coalesce(sum((1 / (1 + exp(-(m.beta0 + m.beta1 * r.lat + m.beta2 * r.lon))) - r.y) * r.lat), 0) AS grad1,
       coalesce(sum((1 / (1 + exp(-(m.beta0 + m.beta1 * r.lat + m.beta2 * r.lon))) - r.y) * r.lon), 0) AS grad2,
       count(r.y) AS n
FROM latest m LEFT JOIN (""" + TRAINING_ROWS_SQL + r""") r ON true
GROUP BY m.model_id, m.iteration
ORDER BY m.model_id
"""

HAZARD_SCORES_RUN_A_SQL = r"""
WITH m AS (SELECT * FROM (""" + LATEST_MODEL_COEFS_SQL + r""") WHERE model_id = 'hz-run-a')
SELECT r.record_id, 1 / (1 + exp(-(m.beta0 + m.beta1 * r.station_lat + m.beta2 * r.station_lon))) AS probability,
       CASE WHEN isfinite(r.acc_ns) AND isfinite(r.acc_ew)
            THEN CAST(greatest(abs(r.acc_ns), abs(r.acc_ew)) > 0.2 AS INTEGER) END AS label
FROM accel_records r CROSS JOIN m
WHERE isfinite(r.station_lat) AND isfinite(r.station_lon)
"""

HAZARD_MODEL_BY_DEPARTMENT_SQL = r"""
WITH RECURSIVE rows AS (
  SELECT regexp_replace(department, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS department,
         station_lat AS lat, station_lon AS lon,
         CASE WHEN greatest(abs(acc_ns), abs(acc_ew)) > 0.2 THEN 1.0 ELSE 0.0 END AS y
  FROM accel_records
  WHERE isfinite(station_lat) AND isfinite(station_lon) AND isfinite(acc_ns) AND isfinite(acc_ew)),
valid AS (SELECT * FROM rows WHERE department <> ''),
steps(department, iteration, grad0, grad1, grad2, beta0, beta1, beta2) AS (
  SELECT DISTINCT department, 0, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE),
         CAST(0 AS DOUBLE), CAST(0 AS DOUBLE)
  FROM valid
  UNION ALL
  SELECT s.department, s.iteration + 1, g.g0, g.g1, g.g2,
         s.beta0 - 0.05 * g.g0, s.beta1 - 0.05 * g.g1, s.beta2 - 0.05 * g.g2
  FROM steps s,
       LATERAL (SELECT sum(e) AS g0, sum(e * lat) AS g1, sum(e * lon) AS g2
                FROM (SELECT 1 / (1 + exp(-(s.beta0 + s.beta1 * lat + s.beta2 * lon))) - y AS e, lat, lon
                      FROM valid WHERE valid.department = s.department)) g
  WHERE s.iteration < 20)
SELECT department, CAST(iteration AS INTEGER) AS iteration, grad0, grad1, grad2, beta0, beta1, beta2
FROM steps
WHERE iteration >= 1
ORDER BY department, iteration
"""

HAZARD_MODEL_RESUME_RUN_B_SQL = r"""
WITH RECURSIVE rows AS (""" + TRAINING_ROWS_SQL + r"""),
latest AS (SELECT * FROM (""" + LATEST_MODEL_COEFS_SQL + r""") WHERE model_id = 'hz-run-b'),
steps(iteration, rate, grad0, grad1, grad2, beta0, beta1, beta2) AS (
  SELECT iteration, learning_rate, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
         beta0, beta1, beta2
  FROM latest
  UNION ALL
  SELECT s.iteration + 1, s.rate, g.g0, g.g1, g.g2,
         s.beta0 - s.rate * g.g0, s.beta1 - s.rate * g.g1, s.beta2 - s.rate * g.g2
  FROM steps s,
       LATERAL (SELECT coalesce(sum(e), 0) AS g0, coalesce(sum(e * lat), 0) AS g1, coalesce(sum(e * lon), 0) AS g2
                FROM (SELECT 1 / (1 + exp(-(s.beta0 + s.beta1 * lat + s.beta2 * lon))) - y AS e, lat, lon
                      FROM rows)) g
  WHERE s.iteration < 20)
SELECT CAST(iteration AS INTEGER) AS iteration, grad0, grad1, grad2, beta0, beta1, beta2
FROM steps
WHERE iteration > (SELECT iteration FROM latest)
ORDER BY iteration
"""

# AUC by the rank-sum formula: positives' mean rank (ties averaged) against the negatives.
HAZARD_MODEL_EVALUATION_SQL = r"""
WITH latest AS (""" + LATEST_MODEL_COEFS_SQL + r"""),
scored AS (
  SELECT m.model_id, r.y, 1 / (1 + exp(-(m.beta0 + m.beta1 * r.lat + m.beta2 * r.lon))) AS p
  FROM latest m CROSS JOIN (""" + TRAINING_ROWS_SQL + r""") r),
per_p AS (SELECT model_id, p, sum(y) AS pos, count(*) AS k FROM scored GROUP BY model_id, p),
ranked AS (
  SELECT *, sum(k) OVER (PARTITION BY model_id ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            - k + (k + 1) / 2.0 AS mean_rank
  FROM per_p),
auc AS (SELECT model_id, sum(pos * mean_rank) AS rank_sum FROM ranked GROUP BY model_id),
summary AS (
  SELECT model_id, count(*) AS n, sum(y) AS positives,
         -avg(y * ln(least(1 - 1e-15, greatest(1e-15, p))) + (1 - y) * ln(1 - least(1 - 1e-15, greatest(1e-15, p))))
           AS mean_log_loss,
         avg(CASE WHEN (p >= 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM scored GROUP BY model_id)
SELECT s.model_id, s.n, CAST(s.positives AS BIGINT) AS positives, s.mean_log_loss, s.accuracy,
       CASE WHEN s.positives > 0 AND s.positives < s.n
            THEN (a.rank_sum - s.positives * (s.positives + 1) / 2) / (s.positives * (s.n - s.positives)) END AS auc
FROM summary s JOIN auc a USING (model_id)
ORDER BY s.model_id
"""

# Mean-gradient descent on coordinates standardized by the population mean and deviation.
HAZARD_MODEL_AVERAGED_SQL = r"""
WITH RECURSIVE raw AS (""" + TRAINING_ROWS_SQL + r"""),
stats AS (SELECT avg(lat) AS m1, stddev_pop(lat) AS s1, avg(lon) AS m2, stddev_pop(lon) AS s2, count(*) AS n FROM raw),
rows AS (
  SELECT CASE WHEN s1 > 0 THEN (lat - m1) / s1 ELSE 0 END AS u, CASE WHEN s2 > 0 THEN (lon - m2) / s2 ELSE 0 END AS v,
         y, n
  FROM raw CROSS JOIN stats),
steps(iteration, grad0, grad1, grad2, beta0, beta1, beta2) AS (
  SELECT 0, CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE), CAST(0 AS DOUBLE),
         CAST(0 AS DOUBLE)
  UNION ALL
  SELECT s.iteration + 1, g.g0, g.g1, g.g2, s.beta0 - 0.05 * g.g0, s.beta1 - 0.05 * g.g1, s.beta2 - 0.05 * g.g2
  FROM steps s,
       LATERAL (SELECT coalesce(avg(e), 0) AS g0, coalesce(avg(e * u), 0) AS g1, coalesce(avg(e * v), 0) AS g2
                FROM (SELECT 1 / (1 + exp(-(s.beta0 + s.beta1 * u + s.beta2 * v))) - y AS e, u, v FROM rows)) g
  WHERE s.iteration < 20)
SELECT CAST(iteration AS INTEGER) AS iteration, grad0, grad1, grad2, beta0, beta1, beta2
FROM steps
WHERE iteration >= 1
ORDER BY iteration
"""

READINGS_WITH_MODEL_IN_FORCE_SQL = r"""
WITH saved AS (
  SELECT saved_at, max(struct_pack(m := model_id, i := iteration, b0 := beta0, b1 := beta1, b2 := beta2)) AS s FROM model_coefs GROUP BY saved_at)
SELECT record_id, s.m AS model_id, s.i AS iteration,
       CASE WHEN isfinite(station_lat) AND isfinite(station_lon)
            THEN CASE WHEN s.b0 + s.b1 * station_lat + s.b2 * station_lon < -700 THEN 0.0
                      ELSE 1 / (1 + exp(-(s.b0 + s.b1 * station_lat + s.b2 * station_lon))) END END AS probability,
       CASE WHEN isfinite(acc_ns) AND isfinite(acc_ew) THEN CAST(greatest(abs(acc_ns), abs(acc_ew)) > 0.2 AS INTEGER) END AS label
FROM (SELECT *, ingest_ts - INTERVAL 1 MICROSECOND AS just_before FROM accel_records) r ASOF LEFT JOIN saved ON r.just_before >= saved.saved_at
"""
