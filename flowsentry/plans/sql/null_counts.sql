-- Null cells per stored column of the raw flow export.
WITH
null_counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM flow_records)
    ON COLUMNS(*) INTO NAME "column" VALUE null_count
)
SELECT "column", null_count::BIGINT AS null_count FROM null_counts
