-- The 20 raw export columns with the most nulls, ties by name.
WITH
null_counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM flow_records)
    ON COLUMNS(*) INTO NAME "column" VALUE null_count
)
SELECT (row_number() OVER (ORDER BY null_count DESC, "column"))::INT AS rank, "column", null_count::BIGINT AS null_count
FROM null_counts WHERE null_count > 0
ORDER BY null_count DESC, "column" LIMIT 20
