"""Entry points over a folder of tables: each takes a session and the folder, returns a DataFrame.

The folder holds ``accel_records.parquet``, ``accel_lines.parquet``,
``stations.parquet`` and ``model_coefs.parquet``. Jobs that write stages,
reports or histories put them in a new folder under the session's shared
checkpoint folder and return the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremorlab.plans import (
    bursts,
    classifier,
    cleaning,
    descriptive,
    exceedance,
    hazard,
    least_squares,
    neighbours,
    profiles,
    quality,
    reports,
    return_levels,
    trend,
)
from tremorlab.session import fresh_path
from tremorlab.sources.tables import (
    read_line_table,
    read_model_coefs,
    read_records,
    read_stations,
    table_path,
)

# The department chosen for the one-department medians of these tables (the largest one).
MEDIAN_DEPARTMENT = "COSTA CENTRAL"
# The saved run scored by hazard_scores.
SCORED_RUN = "hz-run-a"
# The run continued by hazard_model_resume (it stopped after 7 steps).
RESUMED_RUN = "hz-run-b"


def mean_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """Mean vertical, north-south and east-west peak per trimmed department."""
    return descriptive.mean_by_department(read_records(spark, tables))


def median_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Exact upper median of the three peaks per event year for the department MEDIAN_DEPARTMENT."""
    return descriptive.median_by_year(read_records(spark, tables), MEDIAN_DEPARTMENT)


def stddev_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """Population standard deviation of the three peaks per department."""
    return descriptive.stddev_by_department(read_records(spark, tables))


def exceedance_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Departments ranked by readings whose signed horizontal peak reaches 0.2, with yearly rate and return period."""
    return exceedance.exceedance_ranking(read_records(spark, tables))


def trend_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Departments ranked by the trend of their monthly mean horizontal peak, steepest rise first."""
    return trend.trend_ranking(read_records(spark, tables))


def ols_global(spark: SparkSession, tables: str) -> DataFrame:
    """Least squares of the vertical peak on the two horizontal peaks over all valid readings."""
    return least_squares.ols_global(read_records(spark, tables))


def ols_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """The vertical-on-horizontal least-squares fit per department, unsolvable groups kept with NULLs."""
    return least_squares.ols_by_department(read_records(spark, tables))


def hazard_model(spark: SparkSession, tables: str) -> DataFrame:
    """Twenty full-batch steps of the logistic hazard recurrence; the history is saved and returned."""
    return hazard.hazard_model(spark, read_records(spark, tables), fresh_path(spark, "hazard_history"))


def approx_median_by_department_year(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based median of the signed horizontal peak per department and year."""
    return descriptive.approx_median_by_department_year(read_records(spark, tables))


def peak_quantiles_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based 50th, 90th and 99th percentiles of the absolute horizontal peak per department."""
    return descriptive.peak_quantiles_by_department(read_records(spark, tables))


def approx_station_count_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """Readings and approximate distinct stations per department."""
    return descriptive.approx_station_count_by_department(read_records(spark, tables))


def median_by_department_year(spark: SparkSession, tables: str) -> DataFrame:
    """Exact upper median of the three peaks per department and event year."""
    return descriptive.median_by_department_year(read_records(spark, tables))


def stddev_by_department_year(spark: SparkSession, tables: str) -> DataFrame:
    """Population deviation of the three peaks per department and event year."""
    return descriptive.stddev_by_department_year(read_records(spark, tables))


def yearly_mean_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """Mean of the three peaks per department and event year."""
    return descriptive.yearly_mean_by_department(read_records(spark, tables))


def department_year_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, median, deviation, maximum and exceedances of the signed peak per department and year."""
    return profiles.department_year_profile(read_records(spark, tables))


def department_profile(spark: SparkSession, tables: str) -> DataFrame:
    """One dashboard row per department: counts, central values, yearly exceedance rate, monthly trend."""
    return profiles.department_profile(read_records(spark, tables))


def exceedance_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """The exceedance summary per department at several thresholds, for hazard curves."""
    return exceedance.exceedance_threshold_sweep(read_records(spark, tables))


def label_rule_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Signed-peak exceedances against absolute-peak hazard labels per department."""
    return exceedance.label_rule_comparison(read_records(spark, tables))


def monthly_exceedance_rate_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Trend of the monthly fraction of readings at or above 0.2 per department."""
    return trend.monthly_exceedance_rate_trend(read_records(spark, tables))


def department_month_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Span of observed event months per department and the calendar months missing inside it."""
    return trend.department_month_coverage(read_records(spark, tables))


def ols_residuals(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted vertical peak and residual per reading under the global fit."""
    return least_squares.ols_residuals(read_records(spark, tables))


def ols_by_department_year(spark: SparkSession, tables: str) -> DataFrame:
    """The vertical-on-horizontal fit per department and event year."""
    return least_squares.ols_by_department_year(read_records(spark, tables))


def parse_record_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Typed line table, written as Parquet for later analyses and read back."""
    path = fresh_path(spark, "parsed_lines")
    quality.parse_record_lines(read_line_table(spark, tables)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def rejected_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine of the mean analysis, written apart from the valid rows and read back."""
    path = fresh_path(spark, "quarantine")
    quality.rejected_lines(read_line_table(spark, tables), "mean").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def validation_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Kept and rejected delivered lines per analysis and first failing reason."""
    return quality.validation_summary(read_line_table(spark, tables))


def latest_model_coefs(spark: SparkSession, tables: str) -> DataFrame:
    """The latest saved coefficients of every hazard-model run."""
    return hazard.latest_model_coefs(read_model_coefs(spark, tables))


def department_name_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Raw department spellings that share a trimmed, upper-cased name with another spelling."""
    return quality.department_name_variants(read_records(spark, tables))


def department_mean_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-department means from the delivered lines, written as a tab-separated report."""
    return reports.department_mean_report(spark, table_path(tables, "accel_lines"),
                                          fresh_path(spark, "mean_report"), fmt="table")


def yearly_median_report(spark: SparkSession, tables: str) -> DataFrame:
    """Yearly upper medians for one department from the delivered lines, written as a report (lenient mode)."""
    return reports.yearly_median_report(spark, table_path(tables, "accel_lines"),
                                        fresh_path(spark, "median_report"), dept=MEDIAN_DEPARTMENT,
                                        strict=False, fmt="table")


def department_stddev_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-department deviations from the delivered lines, written as a report."""
    return reports.department_stddev_report(spark, table_path(tables, "accel_lines"),
                                            fresh_path(spark, "stddev_report"), fmt="table")


def exceedance_ranking_report(spark: SparkSession, tables: str) -> DataFrame:
    """The exceedance ranking from the delivered lines, with yearly and rate stages and the report written."""
    return reports.exceedance_ranking_report(spark, table_path(tables, "accel_lines"),
                                             fresh_path(spark, "exceedance_report"), fmt="table")


def trend_ranking_report(spark: SparkSession, tables: str) -> DataFrame:
    """The trend ranking from the delivered lines, with monthly and fit stages and the report written."""
    return reports.trend_ranking_report(spark, table_path(tables, "accel_lines"),
                                        fresh_path(spark, "trend_report"), fmt="table")


def ols_global_report(spark: SparkSession, tables: str) -> DataFrame:
    """The global least-squares fit from the delivered lines, written as a one-row report."""
    return reports.ols_report(spark, table_path(tables, "accel_lines"), fresh_path(spark, "ols_report"),
                              mode="GLOBAL", fmt="table")


def ols_department_report(spark: SparkSession, tables: str) -> DataFrame:
    """The per-department fit from the delivered lines, written as a report with NA for unsolvable groups."""
    return reports.ols_report(spark, table_path(tables, "accel_lines"), fresh_path(spark, "ols_dept_report"),
                              mode="DEPT", fmt="table")


def hazard_model_report(spark: SparkSession, tables: str) -> DataFrame:
    """The hazard recurrence trained on the delivered lines; skipped lines, history and final coefficients written."""
    return reports.hazard_model_report(spark, table_path(tables, "accel_lines"),
                                       fresh_path(spark, "hazard_report"), fmt="table")


def hazard_model_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Continue the stopped run RESUMED_RUN from its last saved step to step 20, extending its history."""
    return hazard.hazard_model_resume(spark, read_records(spark, tables), read_model_coefs(spark, tables),
                                      RESUMED_RUN, fresh_path(spark, "resumed_history"))


def trend_ranking_from_stage(spark: SparkSession, tables: str) -> DataFrame:
    """The trend ranking finished from a monthly stage saved and read back in the text layout."""
    return trend.trend_ranking_from_stage(spark, read_records(spark, tables), fresh_path(spark, "month_stage"))


def exceedance_ranking_from_stage(spark: SparkSession, tables: str) -> DataFrame:
    """The exceedance ranking finished from a yearly stage saved and read back in the text layout."""
    return exceedance.exceedance_ranking_from_stage(spark, read_records(spark, tables),
                                                    fresh_path(spark, "year_stage"), fresh_path(spark, "rate_stage"))


def hazard_model_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty-step hazard recurrence run separately for every department."""
    return hazard.hazard_model_by_department(read_records(spark, tables))


def hazard_model_averaged(spark: SparkSession, tables: str) -> DataFrame:
    """Descent with the mean gradient on standardized coordinates, a recurrence that converges."""
    return hazard.hazard_model_averaged(spark, read_records(spark, tables))


def hazard_logistic_optimum(spark: SparkSession, tables: str) -> DataFrame:
    """Maximum-likelihood logistic coefficients on station position, with their mean log loss."""
    return hazard.hazard_logistic_optimum(spark, read_records(spark, tables))


def hazard_model_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Log loss, accuracy and AUC of every saved run's latest coefficients on the readings."""
    return hazard.hazard_model_evaluation(spark, read_records(spark, tables), read_model_coefs(spark, tables))


def exceedance_report_text(spark: SparkSession, tables: str) -> DataFrame:
    """The exact printed lines of the exceedance ranking report, written as one file."""
    ranking = exceedance.exceedance_ranking(read_records(spark, tables))
    return reports.exceedance_report_text(spark, ranking, fresh_path(spark, "exceedance_text"))


def ols_department_report_text(spark: SparkSession, tables: str) -> DataFrame:
    """The exact printed lines of the per-department least-squares report, written as one file."""
    fit = least_squares.ols_by_department(read_records(spark, tables))
    return reports.ols_report_text(spark, fit, fresh_path(spark, "ols_text"))


def strongest_readings_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """The five strongest distinct readings of each department by absolute horizontal peak."""
    return exceedance.strongest_readings_by_department(read_records(spark, tables))


def top_stations_by_exceedances(spark: SparkSession, tables: str) -> DataFrame:
    """The ten stations with the most readings whose signed peak reaches 0.2."""
    return exceedance.top_stations_by_exceedances(read_records(spark, tables))


def station_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Readings, exceedances and strongest peak per station code, with the station list's network and department."""
    return exceedance.station_summary(read_records(spark, tables), read_stations(spark, tables))


def department_year_exceedances(spark: SparkSession, tables: str) -> DataFrame:
    """Exceeding and all readings per department and year (the ranking's first stage)."""
    return exceedance.department_year_exceedances(read_records(spark, tables)).orderBy("department", "year")


def department_rate_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Mean yearly exceedance fraction, years and totals per department (the ranking's second stage)."""
    yearly = exceedance.department_year_exceedances(read_records(spark, tables))
    return exceedance.department_rate_summary(yearly).orderBy("department")


def department_monthly_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Exact rounded mean signed horizontal peak per department and month (the trend's first stage)."""
    return trend.department_monthly_mean(read_records(spark, tables)).orderBy("department", "year_month")


def monthly_series_index(spark: SparkSession, tables: str) -> DataFrame:
    """Each department's observed months numbered 0 to n-1 in time order."""
    monthly = trend.department_monthly_mean(read_records(spark, tables))
    return trend.monthly_series_index(monthly).orderBy("department", "year_month")


def department_trend_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Trend fit with intercept of each department's monthly series (the trend's second stage)."""
    monthly = trend.department_monthly_mean(read_records(spark, tables))
    return trend.department_trend_fit(trend.monthly_series_index(monthly)).orderBy("department")


def trend_calendar_axis(spark: SparkSession, tables: str) -> DataFrame:
    """Trend of the monthly means on a calendar month axis, so gaps in observation count."""
    return trend.trend_calendar_axis(read_records(spark, tables))


def regression_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Mergeable least-squares sums per department."""
    return least_squares.regression_moments(read_records(spark, tables))


def logistic_gradient_at(spark: SparkSession, tables: str) -> DataFrame:
    """Summed logistic-loss gradient of every saved run at its latest coefficients."""
    return hazard.logistic_gradient_at(spark, read_records(spark, tables), read_model_coefs(spark, tables))


def hazard_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Hazard probability and label per reading under the saved run SCORED_RUN."""
    return hazard.hazard_scores(read_records(spark, tables), read_model_coefs(spark, tables), SCORED_RUN)


def horizontal_peaks(spark: SparkSession, tables: str) -> DataFrame:
    """Signed and absolute horizontal peak, exceedance flag, hazard label and date buckets per reading."""
    return exceedance.horizontal_peaks(read_records(spark, tables))


def hazard_location_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out quality of boosted trees on position and date against logistic regression on position."""
    return classifier.hazard_location_classifier(spark, read_records(spark, tables))


def exceedance_by_network(spark: SparkSession, tables: str) -> DataFrame:
    """Exceedances and mean yearly exceedance fraction per station network."""
    return exceedance.exceedance_by_network(read_records(spark, tables), read_stations(spark, tables))


def readings_outside_service(spark: SparkSession, tables: str) -> DataFrame:
    """Readings dated before a station opened or after it closed, per listed station."""
    return quality.readings_outside_service(read_records(spark, tables), read_stations(spark, tables))


def station_position_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Per listed station: readings recorded over 1 km from its surveyed position, and the largest offset."""
    return quality.station_position_drift(read_records(spark, tables), read_stations(spark, tables))


def exceedance_ranking_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """The exceedance ranking with repeated readings counted once, beside the one that counts them all."""
    return exceedance.exceedance_ranking_distinct(read_records(spark, tables))


def return_levels_by_department(spark: SparkSession, tables: str) -> DataFrame:
    """Per department, the horizontal peak expected once in 10, 50, 100 and 475 years."""
    return return_levels.return_levels_by_department(read_records(spark, tables))


def aftershock_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of days with far more readings than usual per department, with their size and strongest peak."""
    return bursts.aftershock_bursts(read_records(spark, tables))


def clean_readings(spark: SparkSession, tables: str) -> DataFrame:
    """One typed row per reading, copies merged and gaps filled; the table is written for later analyses."""
    path = fresh_path(spark, "clean_readings")
    cleaning.clean_readings(read_records(spark, tables), read_stations(spark, tables)).write.parquet(path)
    return spark.read.parquet(path)


def resent_files(spark: SparkSession, tables: str) -> DataFrame:
    """Delivered files that only repeat an earlier file, with that file."""
    return cleaning.resent_files(read_line_table(spark, tables))


def station_bias(spark: SparkSession, tables: str) -> DataFrame:
    """How much higher or lower each station reads than its neighbours on shared days."""
    return neighbours.station_bias(read_records(spark, tables), read_stations(spark, tables))


def hazard_map(spark: SparkSession, tables: str) -> DataFrame:
    """Smoothed probability of a horizontal peak above 0.2 for each quarter-degree cell with readings."""
    return neighbours.hazard_map(read_records(spark, tables))


def readings_with_model_in_force(spark: SparkSession, tables: str) -> DataFrame:
    """Each reading scored by the hazard model that was saved last before it was loaded."""
    return hazard.readings_with_model_in_force(read_records(spark, tables), read_model_coefs(spark, tables))


def exceedance_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Exceedances by district, province, department and country, in levels that add up."""
    return exceedance.exceedance_rollup(read_records(spark, tables))


def monthly_mean_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """How far each department's monthly mean moved with every later delivery cut-off."""
    return trend.monthly_mean_revisions(read_records(spark, tables))


def station_level_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """Months in which a station's recorded level jumped."""
    return neighbours.station_level_shifts(read_records(spark, tables))


def regional_shaking(spark: SparkSession, tables: str) -> DataFrame:
    """Earthquakes, each with the readings and stations that recorded it."""
    return neighbours.regional_shaking(read_records(spark, tables))
