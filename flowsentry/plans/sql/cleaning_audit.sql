-- What cleaning removes from the two flow exports, and the rows left.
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
)
SELECT
    (SELECT count(*) FROM parsed)::BIGINT AS input_rows,
    ((SELECT count(*) * 78 FROM parsed)
     - (SELECT count(*) FROM (UNPIVOT (SELECT * EXCLUDE (source_file, line_no, label) FROM parsed)
                              ON COLUMNS(*) INTO NAME col VALUE v)))::BIGINT AS missing_cells,
    (SELECT count(*) FROM parsed WHERE label IS NULL)::BIGINT AS unlabeled_rows,
    ((SELECT count(*) FROM parsed WHERE label IS NOT NULL) - (SELECT count(*) FROM complete))::BIGINT AS incomplete_rows,
    ((SELECT count(*) FROM complete) - (SELECT count(*) FROM clean))::BIGINT AS duplicate_rows,
    (SELECT count(*) FROM clean)::BIGINT AS clean_rows
