WITH
-- include: csv_records
,
-- include: cell_values
, file_columns AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM csv_files
), column_cells AS (
    SELECT c.*, r.record_no, r.filled[c.column_no] AS text
    FROM file_columns c LEFT JOIN csv_records r USING (file_id)
)
SELECT file_id, column_no, column_name,
       CASE count(text) WHEN 0 THEN 'empty' WHEN count(strict_integer) THEN 'integer'
            WHEN count(*) FILTER (is_number) THEN 'float' ELSE 'text' END AS inferred_type,
       count(record_no) AS row_count, count(record_no) - count(text) AS null_count
FROM column_cells LEFT JOIN cell_values USING (text)
GROUP BY file_id, column_no, column_name
