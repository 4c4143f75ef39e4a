-- Every run generator feedback rounds, as written.
WITH
feed_files AS (
    SELECT path, arg_max(content, modified_at) AS content FROM report_files WHERE path LIKE '%generator_feedback.csv' GROUP BY path
),
feed_lines AS (
    SELECT path, line, idx FROM (
        SELECT path, unnest(list_filter(list_transform(string_split(content, chr(10)),
                                                       lambda x: regexp_replace(x, '\r$', '')),
                                        lambda x: trim(x) <> '')) AS line,
               unnest(range(1, 1 + len(list_filter(string_split(content, chr(10)), lambda x: trim(regexp_replace(x, '\r$', '')) <> '')))) AS idx
        FROM feed_files
    )
),
feed_cells AS (
    SELECT h.path, d.idx - 1 AS line_no,
           list_transform(string_split(h.line, ','), lambda x: trim(x)) AS header, string_split(d.line, ',') AS cells
    FROM feed_lines h JOIN feed_lines d ON h.path = d.path AND h.idx = 1 AND d.idx > 1
)
SELECT regexp_extract(path, '(?:^|/)runs/([^/]+)', 1) AS run,
       TRY_CAST(trim(cells[list_position(header, 'round_id')]) AS INT) AS round_id,
       CASE WHEN regexp_full_match(trim(cells[list_position(header, 'detection_rate')]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cells[list_position(header, 'detection_rate')]) AS DOUBLE) END AS detection_rate, CASE WHEN regexp_full_match(trim(cells[list_position(header, 'stealth_weight')]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cells[list_position(header, 'stealth_weight')]) AS DOUBLE) END AS stealth_weight,
       CASE WHEN regexp_full_match(trim(cells[list_position(header, 'generator_loss')]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(cells[list_position(header, 'generator_loss')]) AS DOUBLE) END AS generator_loss
FROM feed_cells WHERE regexp_full_match(trim(cells[list_position(header, 'round_id')]), '[+-]?[0-9]+')
