-- Closeness and stealth terms of the clean attack flows against the centroids and baseline detector.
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
row_weights AS (
    SELECT stage, feature, weight FROM detector_weights WHERE detector = 'tabular' AND feature IS NOT NULL
),
row_intercepts AS (
    SELECT stage, arg_min(weight, weight_id) AS intercept FROM detector_weights
    WHERE detector = 'tabular' AND feature IS NULL AND window_stat IS NULL GROUP BY stage
),
logits AS (
    SELECT z.source_file, z.line_no, z.label, w.stage, b.intercept + sum(w.weight * z.z) AS s
    FROM z_long z JOIN row_weights w USING (feature) JOIN row_intercepts b USING (stage)
    GROUP BY z.source_file, z.line_no, z.label, w.stage, b.intercept
),
scored AS (
    SELECT source_file, line_no, label, stage, s,
           1.0 / (1.0 + exp(-s)) AS p,
           CASE WHEN 1.0 / (1.0 + exp(-s)) >= 0.5 THEN 1 ELSE 0 END AS pred,
           CASE WHEN label = 'BENIGN' THEN 0 ELSE 1 END AS y
    FROM logits
),
centroids AS (SELECT label, feature, avg(z) AS c FROM z_long GROUP BY label, feature),
attack_z AS (SELECT z.*, c.c FROM z_long z JOIN centroids c USING (label, feature) WHERE z.label <> 'BENIGN'),
batch_mean AS (SELECT feature, avg(z) AS bm FROM attack_z GROUP BY feature),
terms AS (
    SELECT (SELECT count(*) FROM (SELECT DISTINCT source_file, line_no FROM attack_z)) AS rows,
           0.15 * (SELECT avg((z - c) * (z - c)) FROM attack_z) AS centroid_term,
           0.05 * (SELECT avg((bm - c) * (bm - c)) FROM batch_mean JOIN centroids USING (feature)
                   WHERE label = 'BENIGN') AS benign_term,
           0.35 * (SELECT avg(p) FROM scored WHERE stage = 'baseline' AND label <> 'BENIGN') AS stealth_term
)
SELECT rows::BIGINT AS rows, centroid_term, benign_term, stealth_term, centroid_term + benign_term + stealth_term AS total
FROM terms
