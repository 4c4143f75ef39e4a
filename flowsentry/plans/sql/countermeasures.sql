-- Distinct defensive advice for each upload row from its top shifted features, at most four.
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
benign_centroid AS (
    SELECT feature, avg(z) AS morphed FROM z_long WHERE label = 'BENIGN' GROUP BY feature
),
upload_full AS (
    SELECT p.source_file, p.line_no, m.feature, m.position, coalesce(z.z, 0.0) AS original
    FROM upload_positions p CROSS JOIN model m
    LEFT JOIN upload_z z ON z.source_file = p.source_file AND z.line_no = p.line_no AND z.feature = m.feature
),
shifts AS (
    SELECT source_file, line_no, feature, position, original, coalesce(b.morphed, 0.0) AS morphed,
           row_number() OVER (PARTITION BY source_file, line_no
                              ORDER BY abs(coalesce(b.morphed, 0.0) - original) DESC, position) AS rank
    FROM upload_full u LEFT JOIN benign_centroid b USING (feature)
),
advice AS (
    SELECT source_file, line_no, rank, CASE
    WHEN lower(feature) LIKE '%port%' THEN 'Block or rate-limit specific destination port anomalies relating to ' || feature || '.'
    WHEN lower(feature) LIKE '%length%' OR lower(feature) LIKE '%size%' THEN 'Deploy Deep Packet Inspection (DPI) to block payloads with unexpected ' || feature || '.'
    WHEN lower(feature) LIKE '%flag%' THEN 'Strengthen firewall rules for TCP control flags, specifically monitoring ' || feature || '.'
    WHEN lower(feature) LIKE '%duration%' OR lower(feature) LIKE '%time%' THEN 'Implement connection timeouts to mitigate low-and-slow evasions utilizing ' || feature || '.'
    ELSE 'Update IDS signatures to monitor baseline deviation for ' || feature || '.' END AS advice FROM shifts WHERE rank <= 5
),
first_use AS (
    SELECT source_file, line_no, advice, min(rank) AS first_rank FROM advice GROUP BY source_file, line_no, advice
)
SELECT source_file, line_no, advice_rank::INT AS advice_rank, advice FROM (
    SELECT source_file, line_no, advice,
           row_number() OVER (PARTITION BY source_file, line_no ORDER BY first_rank) AS advice_rank
    FROM first_use
) WHERE advice_rank <= 4
