-- Rows and windows scored and flagged per uploaded file.
WITH
model AS (
    SELECT feature, position, center, scale,
           trim(regexp_replace(lower(feature), '[^a-z0-9]+', '_', 'g'), '_') AS col
    FROM scaler_params
),
row_weights AS (
    SELECT stage, feature, weight FROM detector_weights WHERE detector = 'tabular' AND feature IS NOT NULL
),
row_intercepts AS (
    SELECT stage, arg_min(weight, weight_id) AS intercept FROM detector_weights
    WHERE detector = 'tabular' AND feature IS NULL AND window_stat IS NULL GROUP BY stage
),
seq_weights AS (
    SELECT stage, feature, window_stat, weight FROM detector_weights
    WHERE detector = 'sequence' AND feature IS NOT NULL AND window_stat IN ('mean', 'std', 'last', 'delta')
),
seq_intercepts AS (
    SELECT stage, arg_min(weight, weight_id) AS intercept FROM detector_weights
    WHERE detector = 'sequence' AND feature IS NULL AND window_stat IS NULL GROUP BY stage
),
uploads AS (
    SELECT DISTINCT ON (source_file, line_no) * FROM traffic_to_score
),
upload_positions AS (
    SELECT source_file, line_no, (row_number() OVER (PARTITION BY source_file ORDER BY line_no) - 1) AS position
    FROM uploads
),
upload_cells AS (
    SELECT source_file, line_no,
           coalesce(CAST(COLUMNS(* EXCLUDE (source_file, line_no, captured_at, sensor_tag)) AS DOUBLE), 'NaN'::DOUBLE)
    FROM uploads
),
upload_long AS (
    UNPIVOT upload_cells ON COLUMNS(* EXCLUDE (source_file, line_no)) INTO NAME col VALUE x
),
upload_z AS (
    SELECT u.source_file, u.line_no, m.feature, m.position AS feature_position,
           CASE WHEN isfinite(u.x) THEN (u.x - m.center) / m.scale ELSE 0.0 END AS z
    FROM upload_long u JOIN model m ON trim(u.col) = m.col
),
upload_row_logits AS (
    SELECT z.source_file, z.line_no, b.intercept + sum(w.weight * z.z) AS s
    FROM upload_z z JOIN row_weights w USING (feature) JOIN row_intercepts b USING (stage)
    WHERE w.stage = 'robust'
    GROUP BY z.source_file, z.line_no, b.intercept
),
all_upload_rows AS (
    SELECT p.source_file, p.line_no, p.position, coalesce(l.s, b.intercept) AS s
    FROM upload_positions p LEFT JOIN upload_row_logits l USING (source_file, line_no),
         (SELECT intercept FROM row_intercepts WHERE stage = 'robust') b
),
upload_framed AS (
    SELECT z.source_file, p.position, z.feature,
           avg(z.z) OVER f AS mean, stddev_pop(z.z) OVER f AS std, z.z AS last, z.z - first_value(z.z) OVER f AS delta,
           count(*) OVER f AS n
    FROM upload_z z JOIN upload_positions p USING (source_file, line_no)
    WINDOW f AS (PARTITION BY z.source_file, z.feature ORDER BY p.position ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
upload_window_logits AS (
    SELECT f.source_file, f.position, sum(w.weight * CASE w.window_stat WHEN 'mean' THEN f.mean
           WHEN 'std' THEN f.std WHEN 'last' THEN f.last ELSE f.delta END) AS s
    FROM upload_framed f JOIN seq_weights w USING (feature)
    WHERE f.n = 10 AND w.stage = 'robust'
    GROUP BY f.source_file, f.position
),
upload_windows AS (
    SELECT p.source_file, p.line_no, p.position, coalesce(l.s, 0.0) + b.intercept AS s
    FROM upload_positions p LEFT JOIN upload_window_logits l USING (source_file, position),
         (SELECT intercept FROM seq_intercepts WHERE stage = 'robust') b
    WHERE p.position >= 9
),
upload_scores AS (
    SELECT source_file, 'row' AS kind, position, line_no, s FROM all_upload_rows
    UNION ALL
    SELECT source_file, 'window', position, line_no, s FROM upload_windows
),
file_scores AS (
    SELECT source_file, kind, position::BIGINT AS position, line_no::BIGINT AS line_no,
           round_even(1.0 / (1.0 + exp(-s)), 6) AS attack_probability,
           (CASE WHEN 1.0 / (1.0 + exp(-s)) >= 0.5 THEN 1 ELSE 0 END)::TINYINT AS predicted_binary_label
    FROM upload_scores
)
SELECT source_file,
       count(*) FILTER (WHERE kind = 'row')::BIGINT AS rows_scored,
       count(*) FILTER (WHERE kind = 'row' AND predicted_binary_label = 1)::BIGINT AS rows_flagged,
       count(*) FILTER (WHERE kind = 'window')::BIGINT AS windows_scored,
       count(*) FILTER (WHERE kind = 'window' AND predicted_binary_label = 1)::BIGINT AS windows_flagged
FROM file_scores GROUP BY source_file
