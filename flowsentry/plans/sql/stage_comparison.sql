-- Retrained against baseline for every metric of every run and split.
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
),
latest AS (
    SELECT run, stage, split, arg_max({'accuracy': accuracy, 'precision': precision, 'recall': recall, 'f1': f1,
           'roc_auc': roc_auc, 'false_positive_rate': false_positive_rate,
           'false_negative_rate': false_negative_rate}, modified_at) AS m
    FROM metric_versions GROUP BY run, stage, split
),
long AS (
    SELECT run, stage, split, unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc', 'false_positive_rate',
                                      'false_negative_rate']) AS metric,
           unnest([m.accuracy, m.precision, m.recall, m.f1, m.roc_auc, m.false_positive_rate,
                   m.false_negative_rate]) AS value
    FROM latest WHERE stage IN ('baseline', 'robust')
),
wide AS (
    SELECT run, split, metric,
           coalesce(max(value) FILTER (WHERE stage = 'baseline'), 0.0) AS baseline,
           coalesce(max(value) FILTER (WHERE stage = 'robust'), 0.0) AS robust
    FROM long GROUP BY run, split, metric
)
SELECT run, split, metric, baseline, robust,
       CASE WHEN baseline <> 0 THEN 100.0 * (robust - baseline) / baseline END AS change_pct,
       CASE WHEN metric IN ('false_positive_rate', 'false_negative_rate') THEN robust < baseline
            ELSE robust > baseline END AS improved
FROM wide
