-- Aligned, scaled upload rows mapped back to raw units with the saved scaler.
WITH
model AS (
    SELECT feature, position, center, scale,
           trim(regexp_replace(lower(feature), '[^a-z0-9]+', '_', 'g'), '_') AS col
    FROM scaler_params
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
)
SELECT p.source_file, p.line_no, m.feature, coalesce(z.z, 0.0) * m.scale + m.center AS raw_value
FROM upload_positions p CROSS JOIN model m
LEFT JOIN upload_z z ON z.source_file = p.source_file AND z.line_no = p.line_no AND z.feature = m.feature
