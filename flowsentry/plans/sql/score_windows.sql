-- Retrained window detector scores of every 10-row window of clean flows within a file.
WITH
raw AS (
    SELECT * FROM flow_records
    UNION ALL BY NAME
    SELECT * FROM flows_legacy
),
parsed AS (
    SELECT source_file, line_no,
           NULLIF(regexp_replace(CAST(label AS VARCHAR), '^\s+|\s+$', '', 'g'), '') AS label,
           CASE WHEN regexp_full_match(trim(COLUMNS(* EXCLUDE (source_file, line_no, label))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(COLUMNS(* EXCLUDE (source_file, line_no, label))) AS DOUBLE))
                THEN TRY_CAST(trim(COLUMNS(* EXCLUDE (source_file, line_no, label))) AS DOUBLE) END
    FROM raw
),
complete AS (
    SELECT * FROM parsed
    WHERE label IS NOT NULL AND COLUMNS(* EXCLUDE (source_file, line_no, label)) IS NOT NULL
),
kept AS (
    SELECT min({'f': source_file, 'l': line_no}) AS first_row, label, COLUMNS(* EXCLUDE (source_file, line_no, label))
    FROM complete
    GROUP BY ALL
),
clean AS (
    SELECT first_row.f AS source_file, first_row.l AS line_no, label,
           CAST(COLUMNS(* EXCLUDE (first_row, label)) AS FLOAT)
    FROM kept
),
model AS (
    SELECT feature, position, center, scale,
           trim(regexp_replace(lower(feature), '[^a-z0-9]+', '_', 'g'), '_') AS col
    FROM scaler_params
),
z_long AS (
    SELECT l.source_file, l.line_no, l.label, m.feature, m.position,
           (CAST(l.x AS DOUBLE) - m.center) / m.scale AS z
    FROM (UNPIVOT clean ON COLUMNS(* EXCLUDE (source_file, line_no, label)) INTO NAME col VALUE x) l
    JOIN model m USING (col)
),
seq_weights AS (
    SELECT stage, feature, window_stat, weight FROM detector_weights
    WHERE detector = 'sequence' AND feature IS NOT NULL AND window_stat IN ('mean', 'std', 'last', 'delta')
),
seq_intercepts AS (
    SELECT stage, arg_min(weight, weight_id) AS intercept FROM detector_weights
    WHERE detector = 'sequence' AND feature IS NULL AND window_stat IS NULL GROUP BY stage
),
positions AS (
    SELECT source_file, line_no, label, (row_number() OVER (PARTITION BY source_file ORDER BY line_no) - 1) AS position
    FROM clean
),
framed AS (
    SELECT z.source_file, p.position, z.feature,
           avg(z.z) OVER f AS mean, stddev_pop(z.z) OVER f AS std, z.z AS last, z.z - first_value(z.z) OVER f AS delta,
           count(*) OVER f AS n
    FROM z_long z JOIN positions p USING (source_file, line_no)
    WINDOW f AS (PARTITION BY z.source_file, z.feature ORDER BY p.position ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
window_logits AS (
    SELECT f.source_file, f.position, b.intercept + sum(w.weight * CASE w.window_stat WHEN 'mean' THEN f.mean
           WHEN 'std' THEN f.std WHEN 'last' THEN f.last ELSE f.delta END) AS s
    FROM framed f JOIN seq_weights w USING (feature) JOIN seq_intercepts b USING (stage)
    WHERE f.n = 10 AND w.stage = 'robust'
    GROUP BY f.source_file, f.position, b.intercept
)
SELECT l.source_file, l.position::BIGINT AS window_end_row, p.line_no::BIGINT AS window_end_line,
       (CASE WHEN p.label = 'BENIGN' THEN 0 ELSE 1 END)::TINYINT AS label_binary,
       1.0 / (1.0 + exp(-l.s)) AS attack_probability,
       (CASE WHEN 1.0 / (1.0 + exp(-l.s)) >= 0.5 THEN 1 ELSE 0 END)::TINYINT AS predicted_binary_label
FROM window_logits l JOIN positions p USING (source_file, position)
