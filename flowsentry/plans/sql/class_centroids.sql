-- Mean scaled model feature per clean class.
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
)
SELECT label, feature, avg(z) AS mean_value FROM z_long GROUP BY label, feature
