WITH
-- include: csv_records
, types AS (
-- include: infer_csv_types
)
SELECT file_id, record_no, column_no, column_name, inferred_type,
       if(inferred_type = 'integer', TRY_CAST(filled[column_no] AS BIGINT), NULL) AS integer_value,
       if(inferred_type = 'float', TRY_CAST(filled[column_no] AS DOUBLE), NULL) AS float_value,
       if(inferred_type = 'text', filled[column_no], NULL) AS text_value
FROM csv_records JOIN types USING (file_id)
