"""DuckDB SQL equivalents of the analytics reports."""

from forcelake.functions.duckdb_sql import dated_rows_sql, processed_rows_sql

_NUMBERED_CURVES_CTE = f"""
curves AS MATERIALIZED (
    SELECT *, row_number() OVER () AS curve, CASE WHEN sample_rate_hz > 0 THEN sample_rate_hz END AS rate
    FROM {dated_rows_sql()}),
points AS (SELECT curve, unnest(samples) AS force, generate_subscripts(samples, 1) - 1 AS pos FROM curves)"""

EXERCISE_ROLLUP_SQL = f"""
SELECT CAST(3 - bit_count(grouping(year, date, exercise_type)) AS INT) AS level, year, date, exercise_type,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users, avg(peak) AS mean_peak, max(peak) AS max_peak
FROM {processed_rows_sql()} GROUP BY ROLLUP (year, date, exercise_type)
"""

CURVE_FEATURES_SQL = f"""
WITH {_NUMBERED_CURVES_CTE},
measured AS (
    SELECT curve, count(force) AS n_valid, avg(force) AS mean_force, sum(force) AS total, max(rise) AS rise
    FROM (SELECT *, force - lag(force) OVER (PARTITION BY curve ORDER BY pos) AS rise FROM points) GROUP BY curve)
SELECT measurement_id, CAST(coalesce(n_valid, 0) AS INT) AS n_valid, peak, mean_force,
       CASE WHEN peak IS NOT NULL THEN (list_position(samples, peak) - 1) / rate END AS time_to_peak_s,
       total / rate AS impulse_ns, rise * rate AS max_rise
FROM curves LEFT JOIN measured USING (curve)
"""

FATIGUE_SQL = f"""
WITH {_NUMBERED_CURVES_CTE},
tails AS (
    SELECT curve, count(*) AS n_tail, regr_slope(force, pos) AS slope, arg_max(force, pos) AS last_force
    FROM points JOIN curves USING (curve)
    WHERE force IS NOT NULL AND pos >= list_position(samples, peak) - 1 GROUP BY curve)
SELECT measurement_id, user_id, peak, CAST(coalesce(n_tail, 0) AS INT) AS n_tail,
       CASE WHEN n_tail >= 2 THEN slope * rate END AS slope_n_per_s,
       CASE WHEN peak > 0 THEN (peak - last_force) / peak END AS fade
FROM curves LEFT JOIN tails USING (curve) WHERE exercise_type = 'METER_ENDURANCE'
"""

REPETITIONS_SQL = f"""
WITH {_NUMBERED_CURVES_CTE},
states AS (
    SELECT curve, measurement_id, pos, force,
           coalesce(last_value(CASE WHEN 2 * force >= peak THEN true WHEN 4 * force <= peak THEN false END IGNORE NULLS)
                    OVER (PARTITION BY curve ORDER BY pos), false) AS is_open
    FROM points JOIN curves USING (curve) WHERE exercise_type = 'REP_COUNT' AND peak > 0 AND force IS NOT NULL),
numbered AS (
    SELECT *, sum(CAST(is_open AND NOT was_open AS INT)) OVER (PARTITION BY curve ORDER BY pos) AS rep_no
    FROM (SELECT *, lag(is_open, 1, false) OVER (PARTITION BY curve ORDER BY pos) AS was_open FROM states))
SELECT measurement_id, CAST(rep_no AS INT) AS rep_no, CAST(min(pos) AS INT) AS start_pos,
       CAST(min(pos) FILTER (NOT is_open) AS INT) AS end_pos, max(force) FILTER (is_open) AS rep_peak
FROM numbered WHERE rep_no > 0 GROUP BY curve, measurement_id, rep_no
"""

SAMPLE_ROWS_SQL = f"""
WITH {_NUMBERED_CURVES_CTE}
SELECT measurement_id, date, CAST(pos AS INT) AS sample_no, pos / rate AS offset_s, force AS force_n,
       avg(force) OVER (PARTITION BY curve ORDER BY pos ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS smooth_n
FROM points JOIN curves USING (curve) WHERE year >= 2019
"""

MEAN_PROFILES_SQL = f"""
WITH closed AS (
    SELECT exercise_type, peak, list_filter(samples, lambda force: force IS NOT NULL) AS valid FROM {dated_rows_sql()}
    WHERE list_count(samples) >= 2 AND peak > 0),
placed AS (
    SELECT *, point * (len(valid) - 1) // 20 + 1 AS below, point * (len(valid) - 1) % 20 / 20 AS weight
    FROM (SELECT *, CAST(unnest(range(21)) AS INT) AS point FROM closed))
SELECT exercise_type, point, count(*) AS n_curves, avg(level) AS mean_level, stddev_pop(level) AS sd_level
FROM (SELECT *, (valid[below] * (1 - weight) + coalesce(valid[below + 1], 0) * weight) / peak AS level FROM placed)
GROUP BY ALL
"""

CLIPPED_PEAKS_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT exercise_type, count(*) AS n_rows, list(CAST(peak AS HUGEINT)) AS peaks, 0 AS n_rounds
    FROM {dated_rows_sql()} WHERE peak IS NOT NULL GROUP BY exercise_type
    UNION ALL
    SELECT exercise_type, n_rows, kept, n_rounds + 1
    FROM (SELECT *, list_filter(peaks, lambda x: (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)) AS kept
          FROM (SELECT *, len(peaks) AS n, list_sum(peaks) AS s, list_sum(list_transform(peaks, lambda x: x * x)) AS q
                FROM passes))
    WHERE len(kept) < n)
SELECT exercise_type, n_rows, len(peaks) AS n_kept, n_rounds, list_avg(peaks) AS mean_peak,
       list_stddev_pop(peaks) AS sd_peak, CAST(list_min(peaks) AS BIGINT) AS min_peak,
       CAST(list_max(peaks) AS BIGINT) AS max_peak
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY exercise_type)
"""

RETEST_CHAINS_SQL = """
WITH RECURSIVE links AS (
    SELECT measurement_id, min(retest_of) AS parent FROM measurements WHERE measurement_id IS NOT NULL GROUP BY ALL),
reached AS (
    SELECT measurement_id, measurement_id AS baseline_id, 0 AS depth FROM links
    WHERE parent IS NULL OR parent NOT IN (SELECT measurement_id FROM links)
    UNION ALL
    SELECT links.measurement_id, baseline_id, depth + 1 FROM reached JOIN links ON parent = reached.measurement_id)
SELECT measurement_id, baseline_id, depth,
       CASE WHEN baseline_id IS NOT NULL THEN count(*) OVER (PARTITION BY baseline_id) END AS family_size,
       baseline_id IS NULL AS looped
FROM links LEFT JOIN reached USING (measurement_id)
"""

STRENGTH_PROGRESS_SQL = f"""
SELECT *, best_peak - lag(best_peak) OVER series AS change, CAST(date - lag(date) OVER series AS INT) AS days_since,
       max(best_peak) OVER series AS record_peak,
       coalesce(best_peak > max(best_peak) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
           AS is_record
FROM (SELECT user_id, muscle, side, date, max(peak) AS best_peak FROM {processed_rows_sql()}
      WHERE exercise_type = 'METER' AND user_id IS NOT NULL AND date IS NOT NULL AND peak IS NOT NULL GROUP BY ALL)
WINDOW series AS (PARTITION BY user_id, muscle, side ORDER BY date)
"""

SIDE_ASYMMETRIES_SQL = f"""
SELECT *, (right_peak - left_peak) / greatest(left_peak, right_peak) AS asymmetry
FROM (SELECT user_id, date, muscle,
             max(peak) FILTER (translate(side, 'left', 'LEFT') = 'LEFT') AS left_peak,
             max(peak) FILTER (translate(side, 'right', 'RIGHT') = 'RIGHT') AS right_peak
      FROM {processed_rows_sql()}
      WHERE exercise_type = 'METER' AND peak > 0 AND user_id IS NOT NULL AND muscle IS NOT NULL AND date IS NOT NULL
      GROUP BY ALL)
WHERE left_peak IS NOT NULL AND right_peak IS NOT NULL
"""

TRAINING_SESSIONS_SQL = rf"""
WITH starts AS (
    SELECT user_id, muscle, date + TRY_CAST(substr(startTime, 12, 8) AS TIME) AS started FROM {dated_rows_sql()}
    WHERE user_id IS NOT NULL AND date IS NOT NULL
      AND regexp_matches(startTime, '^.{{10}}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')),
marked AS (
    SELECT *, coalesce(started - lag(started) OVER (PARTITION BY user_id ORDER BY started) > INTERVAL 1800 SECOND, true)
                  AS opens
    FROM starts)
SELECT user_id, session_no, strftime(min(started), '%Y-%m-%d %H:%M:%S') AS first_start,
       strftime(max(started), '%Y-%m-%d %H:%M:%S') AS last_start, count(*) AS n_rows,
       count(DISTINCT muscle) AS n_muscles
FROM (SELECT *, CAST(sum(CAST(opens AS INT)) OVER (PARTITION BY user_id ORDER BY started) AS INT) AS session_no
      FROM marked)
GROUP BY ALL
"""

ADHERENCE_COHORTS_SQL = f"""
WITH counted AS (
    SELECT strftime(began, '%Y-%m') AS cohort, CAST(date_diff('month', began, date) AS INT) AS months_since,
           count(DISTINCT user_id) AS n_users
    FROM (SELECT user_id, date, min(date) OVER (PARTITION BY user_id) AS began FROM {dated_rows_sql()}
          WHERE user_id IS NOT NULL AND year(date) >= 2019)
    GROUP BY ALL)
SELECT *, first_value(n_users) OVER (PARTITION BY cohort ORDER BY months_since) AS cohort_size,
       n_users / cohort_size AS share
FROM counted
"""

RETEST_AGREEMENT_SQL = f"""
WITH tests AS (
    SELECT * FROM {dated_rows_sql()} WHERE measurement_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY measurement_id
        ORDER BY received_at DESC NULLS LAST, user_id DESC NULLS LAST, exercise_type DESC NULLS LAST,
                 muscle DESC NULLS LAST, side DESC NULLS LAST, retest_of DESC NULLS LAST, peak DESC NULLS LAST) = 1)
SELECT exercise_type, muscle, count(*) AS n_pairs, avg(earlier.peak) AS mean_peak,
       avg(retest.peak - earlier.peak) AS mean_change,
       stddev_samp(retest.peak - earlier.peak) / sqrt(2) AS typical_error
FROM tests retest JOIN tests earlier USING (user_id, exercise_type, muscle, side)
WHERE retest.retest_of = earlier.measurement_id AND retest.measurement_id <> earlier.measurement_id
  AND retest.peak BETWEEN 1 AND 5000 AND earlier.peak BETWEEN 1 AND 5000
GROUP BY ALL
"""

STRENGTH_RANKS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY muscle) AS n_users,
       (rank() OVER (PARTITION BY muscle ORDER BY best_peak) - 1) / n_users AS share_weaker
FROM (SELECT user_id, muscle, max(peak) AS best_peak FROM {processed_rows_sql()}
      WHERE exercise_type = 'METER' AND peak BETWEEN 1 AND 5000
        AND user_id IS NOT NULL AND muscle IS NOT NULL AND date IS NOT NULL
      GROUP BY ALL)
"""
