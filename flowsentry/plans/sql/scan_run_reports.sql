-- Every readable metrics report version, NaN read as null.
WITH
metric_files AS (
    SELECT path, modified_at,
           regexp_replace(regexp_replace(content, '([:\[,]\s*)NaN(\s*[,}\]])', '\1null\2', 'g'),
                          '([:\[,]\s*)NaN(\s*[,}\]])', '\1null\2', 'g') AS doc
    FROM report_files WHERE path LIKE '%_metrics.json'
),
metric_versions AS (
    SELECT regexp_extract(path, '(?:^|/)runs/([^/]+)', 1) AS run, regexp_extract(path, '([^/]+)$', 1) AS file_name,
           modified_at,
           json_extract_string(doc, '$.stage') AS stage, json_extract_string(doc, '$.split') AS split,
           TRY_CAST(json_extract_string(doc, '$.accuracy') AS DOUBLE) AS accuracy,
           TRY_CAST(json_extract_string(doc, '$.precision') AS DOUBLE) AS precision,
           TRY_CAST(json_extract_string(doc, '$.recall') AS DOUBLE) AS recall,
           TRY_CAST(json_extract_string(doc, '$.f1') AS DOUBLE) AS f1,
           TRY_CAST(json_extract_string(doc, '$.roc_auc') AS DOUBLE) AS roc_auc,
           TRY_CAST(json_extract_string(doc, '$.false_positive_rate') AS DOUBLE) AS false_positive_rate,
           TRY_CAST(json_extract_string(doc, '$.false_negative_rate') AS DOUBLE) AS false_negative_rate
    FROM metric_files WHERE json_valid(doc) AND json_type(doc::JSON) = 'OBJECT'
)
SELECT * FROM metric_versions
