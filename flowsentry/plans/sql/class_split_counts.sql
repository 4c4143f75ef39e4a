-- Rows per split after undersampling to the smallest class and splitting 60/20/20.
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
sizes AS (
    SELECT count(*) AS k, min(n) AS m FROM (SELECT label, count(*) AS n FROM clean GROUP BY label)
),
totals AS (SELECT coalesce(k * m, 0) AS total, ceil(coalesce(k * m, 0) / 5.0) AS test FROM sizes),
parts AS (SELECT total, test, ceil((total - test) / 4.0) AS validation FROM totals)
SELECT 'test' AS split, test::BIGINT AS row_count FROM parts
UNION ALL SELECT 'validation', validation::BIGINT FROM parts
UNION ALL SELECT 'train', (total - test - validation)::BIGINT FROM parts
