WITH
-- include: csv_records
SELECT file_path AS source_file, * EXCLUDE (file_id, file_path) FROM csv_texts
