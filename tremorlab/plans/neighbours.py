"""Stations against their neighbours and their own past, earthquakes seen by several stations, and the hazard map."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremorlab.functions.dates import calendar_day, moment_seconds
from tremorlab.functions.geo import SPHERE_KM, great_circle_km, with_cube, with_near_cubes
from tremorlab.functions.text import finite
from tremorlab.operators.sizing import broadcast_if_small, materialize
from tremorlab.plans.readings import HORIZONTAL, THRESHOLD, drop_invalid, with_peaks


def log_peaks(records: DataFrame) -> DataFrame:
    """``station_code, day, x``: the logarithm of each positive absolute horizontal peak with a real event day."""
    rows = with_peaks(drop_invalid(records, department=False, measures=HORIZONTAL)).withColumn("day", calendar_day("event_date"))
    return rows.where((F.col("a") > 0) & F.col("day").isNotNull()).select("station_code", "day", F.ln("a").alias("x"))


def station_neighbours(stations: DataFrame, reach_km: float) -> DataFrame:
    """Pairs ``station_code, neighbour`` of different stations at most ``reach_km`` apart."""
    placed = stations.where(finite("station_lat") & finite("station_lon")).select("station_code", "station_lat", "station_lon")
    others = placed.select(F.col("station_code").alias("neighbour"), F.col("station_lat").alias("lat"), F.col("station_lon").alias("lon"))
    pairs = with_near_cubes(placed, "station_lat", "station_lon", reach_km).join(with_cube(others, "lat", "lon", reach_km), "cube")
    distance = great_circle_km(F.col("station_lat"), F.col("station_lon"), F.col("lat"), F.col("lon"), SPHERE_KM)
    return pairs.where((F.col("station_code") != F.col("neighbour")) & (distance <= reach_km)).select("station_code", "neighbour")


def station_bias(records: DataFrame, stations: DataFrame, reach_km: float = 50.0) -> DataFrame:
    """How far each listed station's mean log peak lies above that of its neighbours on shared days.

    Readings are averaged per station and day first, so a station's number of
    readings on a day doesn't weigh, and the join sees one row per station and
    day. ``bias`` is the mean difference over all ``n_pairs`` combinations of a
    neighbour and a shared day, NULL without any.
    """
    daily = log_peaks(records).groupBy("station_code", "day").agg(F.avg("x").alias("level"))
    other = daily.select(F.col("station_code").alias("neighbour"), "day", F.col("level").alias("other_level"))
    shared = station_neighbours(stations, reach_km).join(daily, "station_code").join(other, ["neighbour", "day"])
    per_pair = shared.groupBy("station_code", "neighbour").agg(F.count(F.lit(1)).alias("days"), F.sum(F.col("level") - F.col("other_level")).alias("difference"))
    per_station = per_pair.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("n_neighbours"), F.sum("days").alias("n_pairs"), (F.sum("difference") / F.sum("days")).alias("bias"))
    return stations.select("station_code").join(per_station, "station_code", "left").select(
        "station_code", F.coalesce("n_neighbours", F.lit(0)).cast("long").alias("n_neighbours"), F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"), "bias")


def hazard_map(records: DataFrame, threshold: float = THRESHOLD, cells_per_degree: int = 4, width_km: float = 50.0) -> DataFrame:
    """Smoothed probability of an absolute horizontal peak above ``threshold`` for each cell with readings.

    Each reading weighs exp(-d²/2w²) by its distance d from the cell's centre, with w = ``width_km``. Readings
    are merged to distinct positions first. Beyond 13 widths a weight is under 1e-36, while
    a cell's own readings weigh almost 1, so farther positions can't change the
    sums and aren't joined.
    """
    rows = with_peaks(drop_invalid(records, department=False, measures=HORIZONTAL))
    rows = rows.where((F.abs("station_lat") < 90) & (F.abs("station_lon") < 180))
    positions = rows.groupBy("station_lat", "station_lon").agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("a") > threshold).cast("long")).alias("n_above"))
    centre = lambda c: (F.floor(F.col(c) * cells_per_degree) + 0.5) / cells_per_degree
    cells = positions.groupBy(centre("station_lat").alias("cell_lat"), centre("station_lon").alias("cell_lon")).agg(F.sum("n").alias("n_readings"))

    reach = 13 * width_km
    near = broadcast_if_small(with_near_cubes(cells, "cell_lat", "cell_lon", reach))
    distance = great_circle_km(F.col("cell_lat"), F.col("cell_lon"), F.col("station_lat"), F.col("station_lon"), SPHERE_KM)
    pairs = with_cube(positions, "station_lat", "station_lon", reach).join(near, "cube").withColumn("weight", F.exp(-distance * distance / (2 * width_km * width_km)))
    return pairs.groupBy("cell_lat", "cell_lon", "n_readings").agg(
        (F.sum(F.col("weight") * F.col("n_above")) / F.sum(F.col("weight") * F.col("n"))).alias("probability"))


def station_level_shifts(records: DataFrame) -> DataFrame:
    """Runs of months in which a station's recorded level stayed the same, and how far it jumped between them.

    A month's level is the mean log peak. The months are split so that the squared deviations from each run's mean,
    plus a penalty per run of 2 v ln(n), are least, where v is half the mean squared change from
    month to month and n the number of months. On ties the fewest runs count, then the earliest breaks.

    The best split of each station's first 1, 2, ... n months is built from the shorter ones. That happens in one array per
    station, which has an entry per month and not per reading.
    """
    month = (F.year("day") * 100 + F.month("day")).alias("month")
    levels = log_peaks(records).groupBy("station_code", month).agg(F.avg("x").alias("x"))
    station = Window.partitionBy("station_code")
    order = station.orderBy("month")
    levels = levels.withColumn("centre", F.avg("x").over(station)).withColumn("c", F.col("x") - F.col("centre"))
    levels = levels.select("station_code", "centre", F.pow(F.col("c") - F.lag("c").over(order), 2).alias("step"),
                           F.struct("month", F.sum("c").over(order).alias("sum"), F.sum(F.col("c") * F.col("c")).over(order).alias("squares")).alias("m"))
    series = levels.groupBy("station_code", "centre").agg(F.array_sort(F.collect_list("m")).alias("m"), F.coalesce(F.avg("step") / 2, F.lit(0.0)).alias("v"))
    before = F.struct(F.lit(0).alias("month"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("squares"))
    series = series.select("station_code", "centre", F.size("m").alias("n"), F.concat(F.array(before), "m").alias("m"), (2 * F.col("v") * F.ln(F.size("m"))).alias("penalty"))

    # The best split of the first j months: its cost, rounded so that equal costs tie, its runs, its breaks, and the exact cost.
    nothing = "named_struct('rounded', 0.0D, 'runs', 0, 'breaks', cast(array() as array<int>), 'cost', 0.0D)"
    spread = "(m[j].squares - m[i].squares - pow(m[j].sum - m[i].sum, 2) / (j - i))"
    split = f"""aggregate(sequence(1, n), array({nothing}), (best, j) -> array_append(best, array_min(transform(
        transform(sequence(0, j - 1), i -> named_struct('i', i, 'cost', best[i].cost + {spread} + penalty)),
        s -> named_struct('rounded', round(s.cost, 9), 'runs', best[s.i].runs + 1, 'breaks', if(s.i = 0, best[0].breaks, array_append(best[s.i].breaks, s.i)), 'cost', s.cost)))))"""
    breaks = series.withColumn("ends", F.expr(f"concat(array(0), element_at({split}, -1).breaks, array(n))"))
    mean = "(m[ends[k]].sum - m[ends[k - 1]].sum) / (ends[k] - ends[k - 1])"
    runs = breaks.select("station_code", "centre", F.explode(F.expr(f"""transform(sequence(1, size(ends) - 1), k -> named_struct(
        'first_month', m[ends[k - 1] + 1].month, 'last_month', m[ends[k]].month, 'n_months', cast(ends[k] - ends[k - 1] as long), 'mean', {mean}))""")).alias("r"))
    previous = F.lag("r.mean").over(station.orderBy("r.first_month"))
    return runs.select("station_code", "r.first_month", "r.last_month", "r.n_months", (F.col("r.mean") + F.col("centre")).alias("mean_level"), (F.col("r.mean") - previous).alias("shift"))


def stronger_neighbours(spots: DataFrame, seconds: int, reach_km: float) -> DataFrame:
    """``id, station_code, n, to``: each spot that has a stronger one within ``seconds`` and ``reach_km``, and the strongest of those.

    Spans of time and cubes of space are eight reaches wide, so that few spots lie near an edge and are copied to the next.
    """
    width = 8 * seconds
    span = lambda shift: F.floor((F.col("moment") + shift) / width)
    searching = with_cube(spots.withColumn("span", span(0)), "station_lat", "station_lon", reach_km, reaches=8)
    others = spots.select(F.explode(F.array_distinct(F.array(span(-seconds), span(seconds)))).alias("span"), F.col("moment").alias("at"),
                          F.col("station_lat").alias("lat"), F.col("station_lon").alias("lon"), F.col("top").alias("other"))
    met = with_near_cubes(others, "lat", "lon", reach_km, reaches=8)
    distance = great_circle_km(F.col("station_lat"), F.col("station_lon"), F.col("lat"), F.col("lon"), SPHERE_KM)
    close = searching.join(met, ["span", "cube"]).where((F.abs(F.col("moment") - F.col("at")) <= seconds) & (F.col("other") > F.col("top")) & (distance <= reach_km))
    return close.groupBy((-F.col("top.minus_id")).alias("id"), "station_code", "n").agg(F.max("other").alias("other")).select(
        "id", "station_code", "n", (-F.col("other.minus_id")).alias("to"))


def regional_shaking(records: DataFrame, seconds: int = 60, reach_km: float = 200.0) -> DataFrame:
    """Earthquakes: readings of several stations that belong to one shaking.

    Each reading points to the strongest one within ``seconds`` and ``reach_km`` of it, on ties the smallest id.
    Readings whose pointers end at the same reading form one earthquake, named after that reading. Of the copies of a
    ``record_id`` only the strongest counts.

    Readings of one moment, position and station point alike, so only such spots are joined with one another. How
    many a spot meets depends on the stations around it, not on the number of readings. Only spots with a
    stronger one near them have a pointer to follow; all others are earthquakes of their own.
    """
    rows = with_peaks(drop_invalid(records, department=False, measures=HORIZONTAL, positions=True))
    rows = rows.withColumn("moment", moment_seconds("event_date", "event_time")).where("moment is not null")
    strongest = F.max(F.struct("a", "moment", "station_lat", "station_lon", "station_code")).alias("r")
    readings = rows.groupBy("record_id").agg(strongest).select("record_id", "r.*")
    spots = materialize(readings.groupBy("moment", "station_lat", "station_lon", "station_code").agg(
        F.max(F.struct("a", (-F.col("record_id")).alias("minus_id"))).alias("top"), F.count(F.lit(1)).alias("n")))

    # Every round doubles the length of the way that a pointer has gone.
    pointers = materialize(stronger_neighbours(spots, seconds, reach_km))
    while True:
        further = pointers.select(F.col("id").alias("to"), F.col("to").alias("next"), F.lit(True).alias("moved"))
        moved = materialize(pointers.join(further, "to", "left").select("id", "station_code", "n", F.when(F.col("moved"), F.col("next")).otherwise(F.col("to")).alias("to"), "moved"))
        pointers = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break

    own = spots.select((-F.col("top.minus_id")).alias("record_id"), "station_code", "n", "moment", "top.a")
    members = own.unionByName(pointers.select(F.col("to").alias("record_id"), "station_code", "n"), allowMissingColumns=True).where("record_id is not null")
    events = members.groupBy("record_id").agg(
        F.timestamp_seconds(F.max("moment")).alias("event_ts"), F.max("a").alias("max_abs_peak"), F.sum("n").alias("n_readings"), F.size(F.collect_set("station_code")).cast("long").alias("n_stations"))
    return events.join(pointers.select(F.col("id").alias("record_id")), "record_id", "left_anti")


# Equivalent SQL (DuckDB, over views named accel_records and stations).
def _distance_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))")


LOG_PEAKS_SQL = r"""
SELECT station_code, CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS day, ln(greatest(abs(acc_ns), abs(acc_ew))) AS x
FROM accel_records
WHERE regexp_full_match(event_date, '[0-9]{8}') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
  AND isfinite(acc_ns) AND isfinite(acc_ew) AND greatest(abs(acc_ns), abs(acc_ew)) > 0
"""

STATION_BIAS_SQL = r"""
WITH daily AS (SELECT station_code, day, avg(x) AS m FROM (""" + LOG_PEAKS_SQL + r""") GROUP BY 1, 2),
pairs AS (
  SELECT a.station_code, b.station_code AS neighbour
  FROM stations a JOIN stations b ON a.station_code <> b.station_code AND isfinite(a.station_lat) AND isfinite(a.station_lon)
   AND isfinite(b.station_lat) AND isfinite(b.station_lon)
   AND """ + _distance_sql("a.station_lat", "a.station_lon", "b.station_lat", "b.station_lon") + r""" <= 50),
shared AS (
  SELECT p.station_code, p.neighbour, d.m - o.m AS difference
  FROM pairs p JOIN daily d ON d.station_code = p.station_code JOIN daily o ON o.station_code = p.neighbour AND o.day = d.day)
SELECT s.station_code, count(DISTINCT neighbour) AS n_neighbours, count(neighbour) AS n_pairs, avg(difference) AS bias
FROM stations s LEFT JOIN shared USING (station_code)
GROUP BY s.station_code
"""

HAZARD_MAP_SQL = r"""
WITH positions AS (
  SELECT station_lat AS lat, station_lon AS lon, count(*) AS n, sum(CASE WHEN greatest(abs(acc_ns), abs(acc_ew)) > 0.2 THEN 1 ELSE 0 END) AS above
  FROM accel_records
  WHERE abs(station_lat) < 90 AND abs(station_lon) < 180 AND isfinite(acc_ns) AND isfinite(acc_ew)
  GROUP BY 1, 2),
cells AS (SELECT (floor(4 * lat) + 0.5) / 4 AS cell_lat, (floor(4 * lon) + 0.5) / 4 AS cell_lon, CAST(sum(n) AS BIGINT) AS n_readings FROM positions GROUP BY 1, 2),
weighed AS (
  SELECT cells.*, n, above, exp(-pow(""" + _distance_sql("cell_lat", "cell_lon", "lat", "lon") + r""", 2) / 5000) AS w FROM cells, positions)
SELECT cell_lat, cell_lon, n_readings, sum(w * above) / sum(w * n) AS probability
FROM weighed GROUP BY 1, 2, 3
"""

REGIONAL_SHAKING_SQL = r"""
WITH RECURSIVE typed AS (
  SELECT record_id, greatest(abs(acc_ns), abs(acc_ew)) AS a, try_strptime(event_date || event_time, '%Y%m%d%H%M%S') AS t, station_lat AS lat, station_lon AS lon, station_code
  FROM accel_records
  WHERE regexp_full_match(event_date, '[0-9]{8}') AND regexp_full_match(event_time, '[0-9]{6}')
    AND isfinite(station_lat) AND isfinite(station_lon) AND isfinite(acc_ns) AND isfinite(acc_ew)),
r AS (
  SELECT record_id, s.a AS a, s.t AS t, s.lat AS lat, s.lon AS lon, s.c AS station_code
  FROM (SELECT record_id, max(struct_pack(a := a, t := t, lat := lat, lon := lon, c := station_code)) AS s FROM typed WHERE t IS NOT NULL GROUP BY record_id)),
pointers AS (
  SELECT x.record_id, first(y.record_id ORDER BY y.a DESC, y.record_id) AS target
  FROM r x JOIN r y ON y.t BETWEEN x.t - INTERVAL 60 SECOND AND x.t + INTERVAL 60 SECOND
   AND """ + _distance_sql("x.lat", "x.lon", "y.lat", "y.lon") + r""" <= 200
  GROUP BY x.record_id),
followed AS (
  SELECT record_id, target FROM pointers
  UNION SELECT f.record_id, p.target FROM followed f JOIN pointers p ON p.record_id = f.target),
ends AS (SELECT f.record_id, f.target FROM followed f JOIN pointers p ON p.record_id = f.target AND p.target = p.record_id)
SELECT target AS record_id, (SELECT t FROM r WHERE r.record_id = target) AS event_ts, (SELECT a FROM r WHERE r.record_id = target) AS max_abs_peak,
       count(*) AS n_readings, count(DISTINCT r.station_code) AS n_stations
FROM ends JOIN r USING (record_id) GROUP BY target
"""
