-- Rows, columns, repeated rows, null cells and columns with nulls of the raw export.
WITH
null_counts AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM flow_records)
    ON COLUMNS(*) INTO NAME "column" VALUE null_count
)
SELECT (SELECT count(*) FROM flow_records)::BIGINT AS row_count,
       81 AS column_count,
       ((SELECT count(*) FROM flow_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flow_records)))::BIGINT
           AS duplicate_rows,
       (SELECT sum(null_count) FROM null_counts)::BIGINT AS null_cells,
       (SELECT count(*) FROM null_counts WHERE null_count > 0)::INT AS columns_with_nulls
