-- Both stages tabular validation loss by epoch per run, zero-padded.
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
)
SELECT coalesce(b.run, r.run) AS run, coalesce(b.epoch, r.epoch)::INT AS epoch,
       coalesce(b.tabular_validation_loss, 0.0) AS baseline, coalesce(r.tabular_validation_loss, 0.0) AS robust
FROM (SELECT * FROM history WHERE stage = 'baseline') b
FULL OUTER JOIN (SELECT * FROM history WHERE stage = 'robust') r ON b.run = r.run AND b.epoch = r.epoch
