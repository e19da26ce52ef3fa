"""Reference SQL for the queries, over views named after the tables (DuckDB dialect).

Each statement says what a query returns in plain relational terms, written
independently of the Spark plans: the neighbourhood is an explicit product of
offsets, the dense grid a product of ranges, and statistics are plain
aggregates.  Tests run both and compare.  Shared steps are common table
expressions defined once below and combined per query.
"""

from __future__ import annotations

# Default grid: box 40.50..40.90 × -74.25..-73.70, 0.01° cells, 40 × 55 × 31 = 68,200 cells.
N_CELLS = 68200

PARSED_LINES = r"""
split AS (
  SELECT line_id, source_file, received_at, line, string_split(line, ',') AS parts FROM trip_lines
),
fields AS (
  SELECT *, len(parts) AS n_fields,
    replace(regexp_replace(parts[2], '^[\s\p{Cc}\p{Z}]+|[\s\p{Cc}\p{Z}]+$', '', 'g'), '/', '-') AS f_time,
    regexp_replace(parts[6], '^[\s\p{Cc}\p{Z}]+|[\s\p{Cc}\p{Z}]+$', '', 'g') AS f_lon,
    regexp_replace(parts[7], '^[\s\p{Cc}\p{Z}]+|[\s\p{Cc}\p{Z}]+$', '', 'g') AS f_lat
  FROM split
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f_time, '\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
         THEN TRY_CAST(replace(f_time, 'T', ' ') AS TIMESTAMP) END AS ts,
    CASE WHEN f_lon = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(f_lon, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(f_lon AS DOUBLE) END AS lon,
    CASE WHEN f_lat = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_full_match(f_lat, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(f_lat AS DOUBLE) END AS lat
  FROM fields
),
parsed AS (
  SELECT line_id, source_file, received_at, line, ts, lon, lat,
    CASE WHEN n_fields < 7 THEN 'too_few_fields'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN lon IS NULL OR lat IS NULL THEN 'bad_coordinate' END AS reason
  FROM typed
),
good AS (SELECT * FROM parsed WHERE reason IS NULL)"""

INSIDE = ("lat >= 40.5e0 AND lat <= 40.9e0 AND lon >= -74.25e0 AND lon <= -73.7e0 "
          "AND NOT isnan(lat) AND NOT isnan(lon)")

CELL_EXPR = """least(floor((lat - 40.5e0) / 0.01e0), 39)::INTEGER AS lat_idx,
    least(floor((lon - -74.25e0) / 0.01e0), 54)::INTEGER AS lon_idx,
    (day(ts) - 1)::INTEGER AS t_idx"""

LINE_CELLS = PARSED_LINES + f""",
kept AS (SELECT * FROM good WHERE {INSIDE}),
pts AS (SELECT line_id, ts, {CELL_EXPR} FROM kept)"""

TRIP_CELLS = f"""
trip_pts AS (
  SELECT DISTINCT trip_id, pickup_ts AS ts, pickup_lat AS lat, pickup_lon AS lon FROM taxi_trips
  WHERE pickup_ts IS NOT NULL AND pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL
),
pts AS (SELECT trip_id, ts, {CELL_EXPR} FROM trip_pts WHERE {INSIDE})"""

EVENT_CELLS = f"""
ev AS (
  SELECT event_id, ts,
    (event_id * 7919 + user_id * 31) % 10007 AS a,
    (event_id * 104729 + user_id * 17) % 10009 AS b, event_type FROM events
),
ev_pts AS (
  SELECT event_id, ts,
    (CASE WHEN event_id % 50 = 0 THEN 0 WHEN event_type IN ('click', 'view') THEN 40735000 + 4 * a
          WHEN event_type = 'purchase' THEN 40635000 + 2 * a ELSE 40480000 + 44 * a END)::DOUBLE / 1e6 AS lat,
    (CASE WHEN event_id % 50 = 0 THEN 0 WHEN event_type IN ('click', 'view') THEN -74005000 + 4 * b
          WHEN event_type = 'purchase' THEN -73795000 + 2 * b ELSE -74270000 + 59 * b END)::DOUBLE / 1e6 AS lon
  FROM ev
),
pts AS (SELECT event_id, ts, {CELL_EXPR} FROM ev_pts
        WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND {INSIDE})"""

COUNTS = """,
counts AS (SELECT lat_idx, lon_idx, t_idx, count(*)::BIGINT AS point_count FROM pts GROUP BY ALL)"""

SCORES = f""",
stats AS (
  SELECT {N_CELLS}::BIGINT AS n_cells, coalesce(sum(point_count), 0)::BIGINT AS total,
    coalesce(sum(point_count::HUGEINT * point_count), 0)::HUGEINT AS sum_sq FROM counts
),
stats2 AS (
  SELECT *, total / n_cells::DOUBLE AS mean,
    sqrt(greatest(sum_sq::DOUBLE / n_cells - (total / n_cells::DOUBLE) * (total / n_cells::DOUBLE), 0)) AS stddev
  FROM stats
),
grid AS (SELECT a.i::INTEGER AS lat_idx, b.i::INTEGER AS lon_idx, c.i::INTEGER AS t_idx
         FROM range(40) a(i), range(55) b(i), range(31) c(i)),
fan AS (
  SELECT (c.lat_idx + x.d)::INTEGER AS lat_idx, (c.lon_idx + y.d)::INTEGER AS lon_idx,
         (c.t_idx + z.d)::INTEGER AS t_idx, c.point_count
  FROM counts c, range(-1, 2) x(d), range(-1, 2) y(d), range(-1, 2) z(d)
),
nbr AS (SELECT lat_idx, lon_idx, t_idx, sum(point_count)::BIGINT AS nbr_sum FROM fan GROUP BY ALL),
cube AS (
  SELECT g.lat_idx, g.lon_idx, g.t_idx, coalesce(c.point_count, 0)::BIGINT AS point_count,
    ((least(g.lat_idx + 1, 39) - greatest(g.lat_idx - 1, 0) + 1)
     * (least(g.lon_idx + 1, 54) - greatest(g.lon_idx - 1, 0) + 1)
     * (least(g.t_idx + 1, 30) - greatest(g.t_idx - 1, 0) + 1))::INTEGER AS nbr_size,
    coalesce(n.nbr_sum, 0)::BIGINT AS nbr_sum
  FROM grid g LEFT JOIN counts c USING (lat_idx, lon_idx, t_idx) LEFT JOIN nbr n USING (lat_idx, lon_idx, t_idx)
),
scores AS (
  SELECT cube.*, nbr_sum - mean * nbr_size AS numerator,
    sqrt((n_cells * nbr_size - nbr_size * nbr_size)::DOUBLE / (n_cells - 1)) * stddev AS denominator
  FROM cube, stats2
),
scored AS (
  SELECT *, CASE WHEN denominator > 0 THEN numerator / denominator END AS z_score FROM scores
)"""

TOP50 = """
SELECT row_number() OVER (ORDER BY z_score DESC, lat_idx, lon_idx, t_idx)::INTEGER AS rank,
  (lat_idx + 4050)::INTEGER AS lat_cell, (lon_idx - 7425)::INTEGER AS lon_cell, t_idx, z_score
FROM scored WHERE z_score IS NOT NULL
ORDER BY z_score DESC, lat_idx, lon_idx, t_idx LIMIT 50"""

LINE_SCORES = "WITH " + LINE_CELLS + COUNTS + SCORES

SQL = {
    "scan_trips": "SELECT line_id, source_file, line AS value FROM trip_lines",
    "parse_trips": "WITH " + PARSED_LINES + "\nSELECT line_id, ts, lon, lat FROM good",
    "parse_rejects": "WITH " + PARSED_LINES + "\nSELECT line_id, source_file, line, reason FROM parsed WHERE reason IS NOT NULL",
    "clip_envelope": "WITH " + LINE_CELLS + "\nSELECT line_id, ts, lon, lat FROM kept",
    "bin_time": "WITH " + LINE_CELLS + "\nSELECT line_id, t_idx FROM pts",
    "bin_space": "WITH " + LINE_CELLS + "\nSELECT line_id, lat_idx, lon_idx FROM pts",
    "trip_cell_assignment": "WITH " + LINE_CELLS + """
SELECT g.line_id, p.line_id IS NOT NULL AS inside, p.lat_idx, p.lon_idx, p.t_idx,
  (p.lat_idx + 4050)::INTEGER AS lat_cell, (p.lon_idx - 7425)::INTEGER AS lon_cell
FROM good g LEFT JOIN pts p USING (line_id)""",
    "cell_counts": "WITH " + LINE_CELLS + COUNTS + "\nSELECT * FROM counts",
    "grid_mean": LINE_SCORES + "\nSELECT n_cells, total, mean FROM stats2",
    "grid_stddev": LINE_SCORES + "\nSELECT n_cells, sum_sq::DECIMAL(38,0) AS sum_sq, stddev FROM stats2",
    "dense_cube": LINE_SCORES + "\nSELECT lat_idx, lon_idx, t_idx, point_count FROM cube",
    "neighborhood_sum": LINE_SCORES + "\nSELECT lat_idx, lon_idx, t_idx, nbr_sum FROM cube",
    "neighborhood_size": LINE_SCORES + "\nSELECT lat_idx, lon_idx, t_idx, nbr_size FROM cube",
    "gi_numerator": LINE_SCORES + "\nSELECT lat_idx, lon_idx, t_idx, numerator FROM scores",
    "gi_denominator": LINE_SCORES + "\nSELECT lat_idx, lon_idx, t_idx, denominator FROM scores",
    "gi_star": LINE_SCORES + "\nSELECT lat_idx, lon_idx, t_idx, point_count, nbr_size, nbr_sum, z_score FROM scored",
    "top_hotspots": LINE_SCORES + """
SELECT row_number() OVER (ORDER BY z_score DESC, lat_idx, lon_idx, t_idx)::INTEGER AS rank,
  lat_idx, lon_idx, t_idx, z_score
FROM scored WHERE z_score IS NOT NULL ORDER BY z_score DESC, lat_idx, lon_idx, t_idx LIMIT 50""",
    "top_coldspots": LINE_SCORES + """
SELECT row_number() OVER (ORDER BY z_score ASC, lat_idx, lon_idx, t_idx)::INTEGER AS rank,
  lat_idx, lon_idx, t_idx, z_score
FROM scored WHERE z_score IS NOT NULL ORDER BY z_score ASC, lat_idx, lon_idx, t_idx LIMIT 50""",
    "label_cells": LINE_SCORES + TOP50,
    "write_hotspots": LINE_SCORES + TOP50,
    "stream_hotspots": LINE_SCORES + TOP50,
    "hotspots": "WITH " + TRIP_CELLS + COUNTS + SCORES + TOP50,
    "event_hotspots": "WITH " + EVENT_CELLS + COUNTS + SCORES + TOP50,
    "hotspot_report": LINE_SCORES + """,
top AS (
  SELECT row_number() OVER (ORDER BY z_score DESC, lat_idx, lon_idx, t_idx)::INTEGER AS rank, *
  FROM scored WHERE z_score IS NOT NULL ORDER BY z_score DESC, lat_idx, lon_idx, t_idx LIMIT 50
)
SELECT rank, (lat_idx + 4050)::INTEGER AS lat_cell, (lon_idx - 7425)::INTEGER AS lon_cell, t_idx, z_score,
  point_count, total, mean, stddev
FROM top, stats2""",
    "daily_top_hotspots": LINE_SCORES + """,
ranked AS (
  SELECT t_idx, row_number() OVER (PARTITION BY t_idx ORDER BY z_score DESC, lat_idx, lon_idx)::INTEGER AS rank,
    lat_idx, lon_idx, z_score FROM scored WHERE z_score IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5""",
    "score_slice": LINE_SCORES + """
SELECT lat_idx, lon_idx, z_score, round(z_score, 2) AS z_2dp FROM scored WHERE t_idx = 14""",
    "count_slice": LINE_SCORES + "\nSELECT lat_idx, lon_idx, point_count FROM cube WHERE t_idx = 0",
    "cell_count_histogram": LINE_SCORES + """
SELECT point_count, count(*)::BIGINT AS cells FROM cube GROUP BY point_count""",
    "occupied_cells_per_day": "WITH " + LINE_CELLS + COUNTS + """,
days AS (SELECT i::INTEGER AS t_idx FROM range(31) d(i))
SELECT d.t_idx, count(c.point_count)::BIGINT AS occupied, coalesce(sum(c.point_count), 0)::BIGINT AS points,
  coalesce(max(c.point_count), 0)::BIGINT AS max_count
FROM days d LEFT JOIN counts c USING (t_idx) GROUP BY d.t_idx""",
    "cell_rollup": "WITH " + LINE_CELLS + COUNTS + """
SELECT 'cell' AS level, lat_idx, lon_idx, t_idx, point_count FROM counts
UNION ALL SELECT 'location', lat_idx, lon_idx, NULL, sum(point_count)::BIGINT FROM counts GROUP BY lat_idx, lon_idx
UNION ALL SELECT 'day', NULL, NULL, t_idx, sum(point_count)::BIGINT FROM counts GROUP BY t_idx
UNION ALL SELECT 'all', NULL, NULL, NULL, sum(point_count)::BIGINT FROM counts""",
    "busiest_cells": LINE_SCORES + """,
hot AS (
  SELECT lat_idx, lon_idx, t_idx FROM scored WHERE z_score IS NOT NULL
  ORDER BY z_score DESC, lat_idx, lon_idx, t_idx LIMIT 50
),
busy AS (
  SELECT row_number() OVER (ORDER BY point_count DESC, lat_idx, lon_idx, t_idx)::INTEGER AS rank, *
  FROM counts ORDER BY point_count DESC, lat_idx, lon_idx, t_idx LIMIT 50
)
SELECT b.rank, b.lat_idx, b.lon_idx, b.t_idx, b.point_count, h.lat_idx IS NOT NULL AS in_top_hotspots
FROM busy b LEFT JOIN hot h USING (lat_idx, lon_idx, t_idx)""",
    "dedup_hotspots": ("WITH " + LINE_CELLS.replace(
        "SELECT line_id, source_file, received_at, line, string_split(line, ',') AS parts FROM trip_lines",
        "SELECT min(line_id) AS line_id, NULL AS source_file, NULL AS received_at, line, "
        "string_split(line, ',') AS parts FROM trip_lines GROUP BY line") + COUNTS + SCORES + TOP50),
    "duplicate_lines": """
SELECT min(line_id) AS first_line_id, line, count(*)::BIGINT AS copies, count(DISTINCT source_file)::INTEGER AS files
FROM trip_lines WHERE NOT regexp_full_match(line, '\\s*') GROUP BY line HAVING count(*) >= 2""",
    "daily_trip_counts": "WITH " + PARSED_LINES + f"""
SELECT ts::DATE AS pickup_date, count(*)::BIGINT AS parsed, count(*) FILTER (WHERE {INSIDE})::BIGINT AS inside
FROM good GROUP BY ALL""",
    "late_lines": "WITH " + PARSED_LINES + """,
months AS (
  SELECT line_id, source_file, ts, received_at,
    strptime(regexp_extract(source_file, 'yellow_(\\d{4}-\\d{2})', 1) || '-01', '%Y-%m-%d')::DATE AS file_month
  FROM good WHERE regexp_extract(source_file, 'yellow_(\\d{4}-\\d{2})', 1) <> ''
)
SELECT line_id, source_file, ts,
  ((year(file_month) * 12 + month(file_month)) - (year(ts) * 12 + month(ts)))::INTEGER AS months_late,
  floor(epoch_us(received_at - ts) / 86400000000.0)::INTEGER AS lag_days
FROM months WHERE (year(file_month) * 12 + month(file_month)) > (year(ts) * 12 + month(ts))""",
    "coordinate_quality": """
WITH c AS (
  SELECT vendor_id, CASE
    WHEN pickup_lat IS NULL OR pickup_lon IS NULL THEN 'null_point'
    WHEN isnan(pickup_lat) OR isnan(pickup_lon) THEN 'nan_point'
    WHEN pickup_lat = 0 AND pickup_lon = 0 THEN 'zero_point'
    WHEN pickup_lat BETWEEN 40.5e0 AND 40.9e0 AND pickup_lon BETWEEN -74.25e0 AND -73.7e0 THEN 'inside'
    WHEN pickup_lon BETWEEN 40.5e0 AND 40.9e0 AND pickup_lat BETWEEN -74.25e0 AND -73.7e0 THEN 'swapped'
    ELSE 'outside' END AS cls
  FROM taxi_trips
)
SELECT vendor_id, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE cls = 'null_point')::BIGINT AS null_point,
  count(*) FILTER (WHERE cls = 'nan_point')::BIGINT AS nan_point,
  count(*) FILTER (WHERE cls = 'zero_point')::BIGINT AS zero_point,
  count(*) FILTER (WHERE cls = 'inside')::BIGINT AS inside,
  count(*) FILTER (WHERE cls = 'swapped')::BIGINT AS swapped,
  count(*) FILTER (WHERE cls = 'outside')::BIGINT AS outside
FROM c GROUP BY vendor_id""",
}



def grouped_scores(keys, n_lat, n_lon, n_t, time_expr="(day(ts) - 1)", weight="1"):
    """CTEs scoring one cube per group of ``keys`` from a ``pts`` CTE with ``keys, lat, lon, ts``."""
    k = "".join(f"{c}, " for c in keys)
    using = ", ".join(keys)
    on = " AND ".join(f"g.{c} = c.{c}" for c in keys) or "TRUE"
    return f""",
binned AS (
  SELECT {k}least(floor((lat - 40.5e0) / 0.01e0), {n_lat - 1})::INTEGER AS lat_idx,
    least(floor((lon - -74.25e0) / 0.01e0), {n_lon - 1})::INTEGER AS lon_idx, {time_expr} AS t_idx,
    {weight} AS w
  FROM gpts WHERE {INSIDE}
),
counts AS (SELECT {k}lat_idx, lon_idx, t_idx::INTEGER AS t_idx, sum(w)::BIGINT AS point_count FROM binned
           WHERE t_idx BETWEEN 0 AND {n_t - 1} GROUP BY ALL),
groups AS (SELECT DISTINCT {using} FROM counts),
stats AS (
  SELECT {k}sum(point_count)::BIGINT AS total, sum(point_count::HUGEINT * point_count)::HUGEINT AS sum_sq
  FROM counts GROUP BY ALL
),
stats2 AS (
  SELECT *, total / {n_lat * n_lon * n_t}.0 AS mean,
    sqrt(greatest(sum_sq::DOUBLE / {n_lat * n_lon * n_t} - (total / {n_lat * n_lon * n_t}.0) ** 2, 0)) AS stddev
  FROM stats
),
grid AS (SELECT {"".join(f"g.{c}, " for c in keys)}a.i::INTEGER AS lat_idx, b.i::INTEGER AS lon_idx,
                c.i::INTEGER AS t_idx
         FROM groups g, range({n_lat}) a(i), range({n_lon}) b(i), range({n_t}) c(i)),
fan AS (
  SELECT {"".join(f"c.{x}, " for x in keys)}(c.lat_idx + x.d)::INTEGER AS lat_idx,
         (c.lon_idx + y.d)::INTEGER AS lon_idx, (c.t_idx + z.d)::INTEGER AS t_idx, c.point_count
  FROM counts c, range(-1, 2) x(d), range(-1, 2) y(d), range(-1, 2) z(d)
),
nbr AS (SELECT {k}lat_idx, lon_idx, t_idx, sum(point_count)::BIGINT AS nbr_sum FROM fan GROUP BY ALL),
cube AS (
  SELECT g.*,
    ((least(g.lat_idx + 1, {n_lat - 1}) - greatest(g.lat_idx - 1, 0) + 1)
     * (least(g.lon_idx + 1, {n_lon - 1}) - greatest(g.lon_idx - 1, 0) + 1)
     * (least(g.t_idx + 1, {n_t - 1}) - greatest(g.t_idx - 1, 0) + 1)) AS nbr_size,
    coalesce(n.nbr_sum, 0) AS nbr_sum
  FROM grid g LEFT JOIN nbr n USING ({using + ", " if keys else ""}lat_idx, lon_idx, t_idx)
),
scored AS (
  SELECT cube.*, s.mean, s.stddev,
    CASE WHEN sqrt(({n_lat * n_lon * n_t} * nbr_size - nbr_size * nbr_size)::DOUBLE / {n_lat * n_lon * n_t - 1}) * s.stddev > 0
         THEN (nbr_sum - s.mean * nbr_size)
              / (sqrt(({n_lat * n_lon * n_t} * nbr_size - nbr_size * nbr_size)::DOUBLE / {n_lat * n_lon * n_t - 1}) * s.stddev)
    END AS z_score
  FROM cube JOIN stats2 s USING ({using})
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {using} ORDER BY z_score DESC, lat_idx, lon_idx, t_idx)::INTEGER AS rank
  FROM scored WHERE z_score IS NOT NULL
)"""


def _trip_points(ts="pickup_ts", lat="pickup_lat", lon="pickup_lon", extra=""):
    return f"""
gpts AS (
  SELECT DISTINCT trip_id, {extra}{ts} AS ts, {lat} AS lat, {lon} AS lon FROM trips_src
  WHERE {ts} IS NOT NULL AND {lat} IS NOT NULL AND {lon} IS NOT NULL
)"""


ONE_GROUP = "trips_src AS (SELECT *, 0 AS g FROM taxi_trips),"
LABELLED_TOP50 = """
SELECT rank, (lat_idx + 4050)::INTEGER AS lat_cell, (lon_idx - 7425)::INTEGER AS lon_cell, t_idx, z_score
FROM ranked WHERE rank <= 50"""

MERGED_TRIPS = """
corr AS (
  SELECT *, lower(trim(action)) AS act FROM trip_corrections WHERE lower(trim(action)) IN ('update', 'delete')
),
eff AS (
  SELECT trip_id, bool_or(act = 'delete') AS deleted,
    arg_max(new_pickup_ts, (corrected_at, correction_id)) FILTER (WHERE act = 'update' AND new_pickup_ts IS NOT NULL) AS s_ts,
    arg_max(new_pickup_lon, (corrected_at, correction_id)) FILTER (WHERE act = 'update' AND new_pickup_lon IS NOT NULL) AS s_lon,
    arg_max(new_pickup_lat, (corrected_at, correction_id)) FILTER (WHERE act = 'update' AND new_pickup_lat IS NOT NULL) AS s_lat,
    arg_max(new_passenger_count, (corrected_at, correction_id)) FILTER (WHERE act = 'update' AND new_passenger_count IS NOT NULL) AS s_pc
  FROM corr GROUP BY trip_id
),
uniq AS (SELECT DISTINCT * FROM taxi_trips),
merged AS (
  SELECT u.trip_id, u.vendor_id, coalesce(e.s_ts, u.pickup_ts) AS pickup_ts, u.dropoff_ts,
    coalesce(e.s_pc, u.passenger_count) AS passenger_count, u.trip_distance,
    coalesce(e.s_lon, u.pickup_lon) AS pickup_lon, coalesce(e.s_lat, u.pickup_lat) AS pickup_lat,
    u.rate_code, u.store_and_fwd, u.dropoff_lon, u.dropoff_lat, u.payment_type, u.fare_amount, u.tip_amount,
    u.total_amount, u.ingested_at
  FROM uniq u LEFT JOIN eff e USING (trip_id) WHERE NOT coalesce(e.deleted, FALSE)
)"""

SQL.update({
    "dropoff_hotspots": "WITH " + ONE_GROUP + _trip_points("dropoff_ts", "dropoff_lat", "dropoff_lon", "g, ")
    + grouped_scores(["g"], 40, 55, 31) + LABELLED_TOP50,
    "hotspots_by_vendor": "WITH trips_src AS (SELECT * FROM taxi_trips)," + _trip_points(extra="vendor_id, ")
    + grouped_scores(["vendor_id"], 40, 55, 31)
    + "\nSELECT vendor_id, rank, lat_idx, lon_idx, t_idx, z_score FROM ranked WHERE rank <= 50",
    "monthly_hotspots": "WITH trips_src AS (SELECT *, date_trunc('month', pickup_ts)::DATE AS month FROM taxi_trips),"
    + _trip_points(extra="month, ") + grouped_scores(["month"], 40, 55, 31)
    + "\nSELECT month, rank, lat_idx, lon_idx, t_idx, z_score FROM ranked WHERE rank <= 50",
    "hotspots_elapsed_days": "WITH " + ONE_GROUP + _trip_points(extra="g, ")
    + grouped_scores(["g"], 40, 55, 181,
                     "floor(date_diff('microsecond', TIMESTAMP '2015-01-01 00:00:00', ts) / 86400000000.0)")
    + """
SELECT rank, (lat_idx + 4050)::INTEGER AS lat_cell, (lon_idx - 7425)::INTEGER AS lon_cell, t_idx,
  (DATE '2015-01-01' + t_idx::INTEGER) AS day, z_score FROM ranked WHERE rank <= 50""",
    "cell_counts_after_merge": None,
})
SQL.pop("cell_counts_after_merge")
SQL["passenger_weighted_hotspots"] = ("WITH " + ONE_GROUP + _trip_points(extra="g, passenger_count, ")
                                      + grouped_scores(["g"], 40, 55, 31, weight="coalesce(passenger_count, 0)")
                                      + LABELLED_TOP50)
for alias, base in [
                    ("stream_cell_counts", "cell_counts"), ("stream_parse_rejects", "parse_rejects"),
                    ]:
    SQL[alias] = SQL[base]



# Grid validity and axis sizes per preset: ceil(extent / cell) in exact integers of the shortest
# decimal text of each double scaled by 10^12 (a DECIMAL division would run in double precision).
PRESET_DIMS = """
pdims AS (
  SELECT *,
    CASE WHEN NOT lat_min < lat_max THEN 'lat_box' WHEN NOT lon_min < lon_max THEN 'lon_box'
         WHEN NOT cell_deg > 0 THEN 'cell' WHEN n_steps < 1 THEN 'steps' WHEN top_k < 1 THEN 'top_k'
         WHEN time_axis NOT IN ('day_of_month', 'elapsed_days', 'elapsed_hours') THEN 'axis'
         WHEN time_axis <> 'day_of_month' AND start_ts IS NULL THEN 'start' END AS problem,
    ((((lat_max::VARCHAR::DECIMAL(30, 12) - lat_min::VARCHAR::DECIMAL(30, 12)) * 1000000000000)::HUGEINT
      + (cell_deg::VARCHAR::DECIMAL(30, 12) * 1000000000000)::HUGEINT - 1)
     // nullif((cell_deg::VARCHAR::DECIMAL(30, 12) * 1000000000000)::HUGEINT, 0))::BIGINT AS d_lat,
    ((((lon_max::VARCHAR::DECIMAL(30, 12) - lon_min::VARCHAR::DECIMAL(30, 12)) * 1000000000000)::HUGEINT
      + (cell_deg::VARCHAR::DECIMAL(30, 12) * 1000000000000)::HUGEINT - 1)
     // nullif((cell_deg::VARCHAR::DECIMAL(30, 12) * 1000000000000)::HUGEINT, 0))::BIGINT AS d_lon
  FROM grid_presets
)"""


def param_grid_scores(params: str, points: str) -> str:
    """CTEs scoring one dense cube per row of a ``params`` CTE (gid, box, cell_deg, time_axis,
    start_ts, n_steps, n_lat, n_lon, top_k) from a ``points`` CTE (trip_id, ts, lat, lon)."""
    return f""",
binned AS (
  SELECT g.gid, least(floor((p.lat - g.lat_min) / g.cell_deg), g.n_lat - 1)::INTEGER AS lat_idx,
    least(floor((p.lon - g.lon_min) / g.cell_deg), g.n_lon - 1)::INTEGER AS lon_idx,
    CASE g.time_axis WHEN 'day_of_month' THEN day(p.ts) - 1
      WHEN 'elapsed_days' THEN floor(date_diff('microsecond', g.start_ts, p.ts) / 86400000000.0)
      ELSE floor(date_diff('microsecond', g.start_ts, p.ts) / 3600000000.0) END AS t_idx
  FROM {points} p, {params} g
  WHERE p.lat >= g.lat_min AND p.lat <= g.lat_max AND p.lon >= g.lon_min AND p.lon <= g.lon_max
    AND NOT isnan(p.lat) AND NOT isnan(p.lon)
),
counts AS (
  SELECT b.gid, lat_idx, lon_idx, t_idx::INTEGER AS t_idx, count(*)::BIGINT AS point_count
  FROM binned b JOIN {params} g USING (gid) WHERE b.t_idx BETWEEN 0 AND g.n_steps - 1 GROUP BY ALL
),
stats AS (
  SELECT g.gid, (g.n_lat * g.n_lon * g.n_steps)::BIGINT AS n, coalesce(sum(c.point_count), 0) AS total,
    coalesce(sum(c.point_count::HUGEINT * c.point_count), 0) AS sum_sq
  FROM {params} g LEFT JOIN counts c USING (gid) GROUP BY ALL
),
stats2 AS (
  SELECT *, total / n::DOUBLE AS mean, sqrt(greatest(sum_sq::DOUBLE / n - (total / n::DOUBLE) ** 2, 0)) AS stddev
  FROM stats
),
g1 AS (SELECT gid, unnest(range(n_lat)) AS lat_idx, n_lon, n_steps FROM {params}),
g2 AS (SELECT gid, lat_idx, unnest(range(n_lon)) AS lon_idx, n_steps FROM g1),
grid AS (SELECT gid, lat_idx::INTEGER AS lat_idx, lon_idx::INTEGER AS lon_idx,
                unnest(range(n_steps))::INTEGER AS t_idx FROM g2),
fan AS (
  SELECT c.gid, c.lat_idx + x.d AS lat_idx, c.lon_idx + y.d AS lon_idx, c.t_idx + z.d AS t_idx, c.point_count
  FROM counts c, range(-1, 2) x(d), range(-1, 2) y(d), range(-1, 2) z(d)
),
nbr AS (SELECT gid, lat_idx, lon_idx, t_idx, sum(point_count)::BIGINT AS nbr_sum FROM fan GROUP BY ALL),
cube AS (
  SELECT gr.gid, gr.lat_idx, gr.lon_idx, gr.t_idx, coalesce(n.nbr_sum, 0) AS nbr_sum,
    ((least(gr.lat_idx + 1, g.n_lat - 1) - greatest(gr.lat_idx - 1, 0) + 1)
     * (least(gr.lon_idx + 1, g.n_lon - 1) - greatest(gr.lon_idx - 1, 0) + 1)
     * (least(gr.t_idx + 1, g.n_steps - 1) - greatest(gr.t_idx - 1, 0) + 1)) AS w
  FROM grid gr JOIN {params} g USING (gid) LEFT JOIN nbr n USING (gid, lat_idx, lon_idx, t_idx)
),
scored AS (
  SELECT cube.*, CASE WHEN sqrt((s.n * w - w * w)::DOUBLE / (s.n - 1)) * s.stddev > 0
    THEN (nbr_sum - s.mean * w) / (sqrt((s.n * w - w * w)::DOUBLE / (s.n - 1)) * s.stddev) END AS z_score
  FROM cube JOIN stats2 s USING (gid)
),
ranked AS (
  SELECT s.*, g.top_k, row_number() OVER (PARTITION BY s.gid ORDER BY z_score DESC, lat_idx, lon_idx, t_idx)::INTEGER AS rank
  FROM scored s JOIN {params} g USING (gid) WHERE z_score IS NOT NULL
)"""


DISTINCT_PICKUPS = """
pickups AS (
  SELECT DISTINCT trip_id, pickup_ts AS ts, pickup_lat AS lat, pickup_lon AS lon FROM taxi_trips
  WHERE pickup_ts IS NOT NULL AND pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL
)"""

VALID_PRESETS = """,
params AS (
  SELECT preset_id AS gid, lat_min, lat_max, lon_min, lon_max, cell_deg, time_axis, start_ts, n_steps,
    d_lat::INTEGER AS n_lat, d_lon::INTEGER AS n_lon, top_k FROM pdims WHERE problem IS NULL
)"""

SQL.update({
    "grid_dimensions": "WITH " + PRESET_DIMS + """
SELECT preset_id, problem IS NULL AS valid, problem,
  CASE WHEN problem IS NULL THEN d_lat::INTEGER END AS n_lat, CASE WHEN problem IS NULL THEN d_lon::INTEGER END AS n_lon,
  CASE WHEN problem IS NULL THEN n_steps END AS n_t,
  CASE WHEN problem IS NULL THEN d_lat * d_lon * n_steps END::BIGINT AS n_cells
FROM pdims""",
    "hotspots_all_presets": "WITH " + PRESET_DIMS + VALID_PRESETS + "," + DISTINCT_PICKUPS
    + param_grid_scores("params", "pickups") + """
SELECT gid AS preset_id, rank, lat_idx, lon_idx, t_idx, z_score FROM ranked WHERE rank <= top_k""",
    "hourly_hotspots": "WITH " + PRESET_DIMS + VALID_PRESETS.replace("WHERE problem IS NULL",
                                                                     "WHERE problem IS NULL AND preset_name = 'core_hourly'")
    + "," + DISTINCT_PICKUPS + param_grid_scores("params", "pickups") + """
SELECT r.rank, r.lat_idx, r.lon_idx, r.t_idx, p.start_ts + to_hours(r.t_idx) AS hour_start, r.z_score
FROM ranked r JOIN params p USING (gid) WHERE r.rank <= r.top_k""",
    "multiscale_hotspots": "WITH " + DISTINCT_PICKUPS + """,
sizes AS (SELECT * FROM (VALUES (0.01e0, 40, 55), (0.02e0, 20, 28), (0.04e0, 10, 14)) v(cell_deg, n_lat, n_lon)),
params AS (
  SELECT cell_deg AS gid, 40.5e0 AS lat_min, 40.9e0 AS lat_max, -74.25e0 AS lon_min, -73.7e0 AS lon_max, cell_deg,
    'day_of_month' AS time_axis, NULL::TIMESTAMP AS start_ts, 31 AS n_steps, n_lat, n_lon, 20 AS top_k FROM sizes
)""" + param_grid_scores("params", "pickups") + """
SELECT gid AS cell_deg, rank, lat_idx, lon_idx, t_idx, z_score FROM ranked WHERE rank <= top_k""",
})



PICKUP_CELL_EXPR = """least(floor((pickup_lat - 40.5e0) / 0.01e0), 39)::INTEGER AS lat_idx,
    least(floor((pickup_lon - -74.25e0) / 0.01e0), 54)::INTEGER AS lon_idx,
    (day(pickup_ts) - 1)::INTEGER AS t_idx"""
PICKUP_INSIDE = ("pickup_lat >= 40.5e0 AND pickup_lat <= 40.9e0 AND pickup_lon >= -74.25e0 AND pickup_lon <= -73.7e0 "
                 "AND NOT isnan(pickup_lat) AND NOT isnan(pickup_lon)")

# The wide block of the custom-neighbourhood query: 2 cells in space and 1 day in time.
WIDE_SCORES = (SCORES
               .replace("range(-1, 2) x(d), range(-1, 2) y(d)", "range(-2, 3) x(d), range(-2, 3) y(d)")
               .replace("least(g.lat_idx + 1, 39) - greatest(g.lat_idx - 1, 0)",
                        "least(g.lat_idx + 2, 39) - greatest(g.lat_idx - 2, 0)")
               .replace("least(g.lon_idx + 1, 54) - greatest(g.lon_idx - 1, 0)",
                        "least(g.lon_idx + 2, 54) - greatest(g.lon_idx - 2, 0)"))

DAY_PLANES = """,
dstats AS (
  SELECT d.i::INTEGER AS t_idx, coalesce(sum(c.point_count), 0) AS total,
    coalesce(sum(c.point_count::HUGEINT * c.point_count), 0) AS sum_sq
  FROM range(31) d(i) LEFT JOIN counts c ON c.t_idx = d.i GROUP BY ALL
),
dstats2 AS (SELECT *, total / 2200.0 AS mean, sqrt(greatest(sum_sq::DOUBLE / 2200 - (total / 2200.0) ** 2, 0)) AS sd
            FROM dstats),
plane AS (SELECT a.i::INTEGER AS lat_idx, b.i::INTEGER AS lon_idx, c.i::INTEGER AS t_idx
          FROM range(40) a(i), range(55) b(i), range(31) c(i)),
pfan AS (SELECT c.lat_idx + x.d AS lat_idx, c.lon_idx + y.d AS lon_idx, c.t_idx, c.point_count
         FROM counts c, range(-1, 2) x(d), range(-1, 2) y(d)),
pnbr AS (SELECT lat_idx, lon_idx, t_idx, sum(point_count)::BIGINT AS nbr_sum FROM pfan GROUP BY ALL),
pcube AS (
  SELECT p.lat_idx, p.lon_idx, p.t_idx,
    ((least(p.lat_idx + 1, 39) - greatest(p.lat_idx - 1, 0) + 1)
     * (least(p.lon_idx + 1, 54) - greatest(p.lon_idx - 1, 0) + 1))::INTEGER AS nbr_size,
    coalesce(n.nbr_sum, 0)::BIGINT AS nbr_sum
  FROM plane p LEFT JOIN pnbr n USING (lat_idx, lon_idx, t_idx)
)"""

MONTHLY_RANKED = ("WITH trips_src AS (SELECT *, date_trunc('month', pickup_ts)::DATE AS month FROM taxi_trips),"
                  + _trip_points(extra="month, ") + grouped_scores(["month"], 40, 55, 31)
                  + ", monthly AS (SELECT month, rank, lat_idx, lon_idx, t_idx, z_score FROM ranked WHERE rank <= 50)")


def _matrix(value: str, source: str) -> str:
    cols = ",\n  ".join(f"max(CASE WHEN lon_idx = {j} THEN {value} END) AS lon_{j}" for j in range(55))
    return f"\nSELECT lat_idx,\n  {cols}\nFROM {source} GROUP BY lat_idx"


SQL.update({
    "custom_neighborhood_gi": "WITH " + LINE_CELLS + COUNTS + WIDE_SCORES
    + "\nSELECT lat_idx, lon_idx, t_idx, nbr_size, nbr_sum, z_score FROM scored",
    "daily_spatial_gi": "WITH " + LINE_CELLS + COUNTS + DAY_PLANES + """
SELECT c.lat_idx, c.lon_idx, c.t_idx, c.nbr_size, c.nbr_sum,
  CASE WHEN sqrt((2200 * c.nbr_size - c.nbr_size * c.nbr_size)::DOUBLE / 2199) * s.sd > 0
       THEN (c.nbr_sum - s.mean * c.nbr_size) / (sqrt((2200 * c.nbr_size - c.nbr_size * c.nbr_size)::DOUBLE / 2199) * s.sd)
  END AS z_score
FROM pcube c JOIN dstats2 s USING (t_idx)""",
    "sparse_hotspots": "WITH " + ONE_GROUP + _trip_points(extra="g, ")
    + grouped_scores(["g"], 40, 55, 181,
                     "floor(date_diff('microsecond', TIMESTAMP '2015-01-01 00:00:00', ts) / 86400000000.0)") + """,
cand AS (
  SELECT lat_idx, lon_idx, t_idx, z_score,
    row_number() OVER (ORDER BY z_score DESC, lat_idx, lon_idx, t_idx)::INTEGER AS rank
  FROM scored WHERE nbr_sum > 0 AND z_score IS NOT NULL
),
top AS (SELECT * FROM cand WHERE rank <= 50)
SELECT rank, lat_idx, lon_idx, t_idx, z_score,
  (SELECT count(*) = 50 AND min(z_score) >= 0 FROM top) AS exact FROM top""",
    "hotspot_churn": MONTHLY_RANKED + """,
m1 AS (SELECT lat_idx, lon_idx, t_idx, rank AS rank_m1 FROM monthly WHERE month = DATE '2015-01-01'),
m2 AS (SELECT lat_idx, lon_idx, t_idx, rank AS rank_m2 FROM monthly WHERE month = DATE '2015-02-01')
SELECT lat_idx, lon_idx, t_idx,
  CASE WHEN rank_m1 IS NOT NULL AND rank_m2 IS NOT NULL THEN 'stayed' WHEN rank_m2 IS NOT NULL THEN 'entered'
       ELSE 'left' END AS status, rank_m1, rank_m2
FROM m1 FULL JOIN m2 USING (lat_idx, lon_idx, t_idx)""",
    "hotspot_persistence": MONTHLY_RANKED + """
SELECT lat_idx, lon_idx, count(DISTINCT month)::INTEGER AS months_hot, count(DISTINCT (month, t_idx))::INTEGER AS days_hot,
  max(z_score) AS best_z, min(month) AS first_month
FROM monthly GROUP BY lat_idx, lon_idx""",
    "hotspot_day_profile": LINE_SCORES + """,
top AS (
  SELECT lat_idx, lon_idx, t_idx, row_number() OVER (ORDER BY z_score DESC, lat_idx, lon_idx, t_idx)::INTEGER AS rank
  FROM scored WHERE z_score IS NOT NULL ORDER BY z_score DESC, lat_idx, lon_idx, t_idx LIMIT 50
),
locs AS (SELECT lat_idx, lon_idx, min(rank)::INTEGER AS best_rank FROM top GROUP BY ALL)
SELECT l.lat_idx, l.lon_idx, d.i::INTEGER AS t_idx, c.point_count, t.rank IS NOT NULL AS is_hot, l.best_rank
FROM locs l, range(31) d(i)
JOIN cube c ON c.lat_idx = l.lat_idx AND c.lon_idx = l.lon_idx AND c.t_idx = d.i
LEFT JOIN top t ON t.lat_idx = l.lat_idx AND t.lon_idx = l.lon_idx AND t.t_idx = d.i""",
    "count_slice_matrix": LINE_SCORES + ", plane AS (SELECT * FROM cube WHERE t_idx = 0)" + _matrix("point_count", "plane"),
    "score_slice_matrix": LINE_SCORES + ", plane AS (SELECT *, round(z_score, 2) AS z2 FROM scored WHERE t_idx = 14)"
    + _matrix("z2", "plane"),
    "stream_threshold_alerts": "WITH " + LINE_CELLS.replace("pts AS (SELECT line_id, ts,", "pts AS (SELECT line_id, ts, received_at,") + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY lat_idx, lon_idx, t_idx ORDER BY received_at, line_id) AS n FROM pts
)
SELECT lat_idx, lon_idx, t_idx, line_id AS alert_line_id, received_at AS alerted_at FROM numbered WHERE n = 20""",
})


def _release_level(cell: str, n_lat: int, n_lon: int, unit: str, source: str, name: str) -> str:
    return f"""
{name}_groups AS (
  SELECT *, {cell}e0 AS cell_deg,
    least(floor((pickup_lat - 40.5e0) / {cell}e0), {n_lat - 1})::INTEGER AS from_lat_idx,
    least(floor((pickup_lon - -74.25e0) / {cell}e0), {n_lon - 1})::INTEGER AS from_lon_idx,
    least(floor((dropoff_lat - 40.5e0) / {cell}e0), {n_lat - 1})::INTEGER AS to_lat_idx,
    least(floor((dropoff_lon - -74.25e0) / {cell}e0), {n_lon - 1})::INTEGER AS to_lon_idx,
    date_trunc('{unit}', pickup_ts)::TIMESTAMP AS period_start
  FROM {source}
),
{name} AS (
  SELECT *, count(*) OVER (PARTITION BY from_lat_idx, from_lon_idx, to_lat_idx, to_lon_idx, period_start) AS trips FROM {name}_groups
),
{name}_left AS (SELECT trip_id, pickup_ts, pickup_lat, pickup_lon, dropoff_lat, dropoff_lon FROM {name} WHERE trips < 5)"""


SQL["anonymous_trip_release"] = f"""
WITH trips AS (
  SELECT DISTINCT trip_id, pickup_ts, pickup_lat, pickup_lon, dropoff_lat, dropoff_lon FROM taxi_trips
  WHERE {PICKUP_INSIDE} AND {PICKUP_INSIDE.replace("pickup", "dropoff")} AND pickup_ts IS NOT NULL
),""" + ",".join([_release_level("0.01", 40, 55, "hour", "trips", "fine"), _release_level("0.02", 20, 28, "day", "fine_left", "middle"),
                  _release_level("0.04", 10, 14, "month", "middle_left", "coarse")]) + " UNION ALL ".join(f"""
SELECT DISTINCT cell_deg, from_lat_idx, from_lon_idx, to_lat_idx, to_lon_idx, period_start, trips FROM {name} WHERE trips >= 5"""
                                                                                              for name in ("fine", "middle", "coarse"))


def reference_sql() -> dict[str, str]:
    """Query name → reference SQL."""
    return dict(SQL)
