-- Last-epoch training loss of each stage per run and the reduction.
WITH
hist_files AS (
    SELECT path, arg_max(content, modified_at) AS content FROM report_files WHERE regexp_matches(path, '(^|/)(baseline|robust)_training_history\.csv$') GROUP BY path
),
hist_lines AS (
    SELECT path, line, idx FROM (
        SELECT path, unnest(list_filter(list_transform(string_split(content, chr(10)),
                                                       lambda x: regexp_replace(x, '\r$', '')),
                                        lambda x: trim(x) <> '')) AS line,
               unnest(range(1, 1 + len(list_filter(string_split(content, chr(10)), lambda x: trim(regexp_replace(x, '\r$', '')) <> '')))) AS idx
        FROM hist_files
    )
),
hist_cells AS (
    SELECT h.path, d.idx - 1 AS line_no,
           list_transform(string_split(h.line, ','), lambda x: trim(x)) AS header, string_split(d.line, ',') AS cells
    FROM hist_lines h JOIN hist_lines d ON h.path = d.path AND h.idx = 1 AND d.idx > 1
),
history AS (
    SELECT regexp_extract(path, '(?:^|/)runs/([^/]+)', 1) AS run,
           regexp_extract(path, '(baseline|robust)_training_history\.csv$', 1) AS stage,
           line_no AS epoch, CASE WHEN regexp_full_match(trim(cells[list_position(header, 'tabular_train_loss')]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cells[list_position(header, 'tabular_train_loss')]) AS DOUBLE) END AS tabular_train_loss,
           CASE WHEN regexp_full_match(trim(cells[list_position(header, 'tabular_validation_loss')]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cells[list_position(header, 'tabular_validation_loss')]) AS DOUBLE) END AS tabular_validation_loss
    FROM hist_cells
),
runs AS (SELECT DISTINCT regexp_extract(path, '(?:^|/)runs/([^/]+)', 1) AS run FROM hist_files),
last AS (SELECT run, stage, arg_max(tabular_train_loss, epoch) AS final FROM history GROUP BY run, stage),
staged AS (
    SELECT r.run,
           CASE WHEN b.run IS NULL THEN 0.0 ELSE b.final END AS baseline_final,
           CASE WHEN x.run IS NULL THEN 0.0 ELSE x.final END AS robust_final
    FROM runs r
    LEFT JOIN (SELECT * FROM last WHERE stage = 'baseline') b ON b.run = r.run
    LEFT JOIN (SELECT * FROM last WHERE stage = 'robust') x ON x.run = r.run
)
SELECT run, baseline_final, robust_final,
       CASE WHEN robust_final < baseline_final
            THEN round(100.0 * (baseline_final - robust_final) / CASE WHEN baseline_final = 0 THEN 1.0 ELSE baseline_final END, 1)
       END AS reduction_pct
FROM staged
