-- The order files as tables: csv_files has each file's header, csv_records its data records, and
-- csv_texts their cells by header name, with null for the spellings of "no value".
csv_rows AS (
    SELECT file_id, file_path, record_no,
           list_transform(
               regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
           ) AS cells
    FROM (
        SELECT file_id, file_path, unnest(records) AS record,
               generate_subscripts(records, 1) - 1 AS record_no
        FROM (
            SELECT *, regexp_extract_all(
                regexp_replace(file_text, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS records
            FROM order_files
        )
    )
),
csv_files AS (
    SELECT f.file_id, f.file_path, coalesce(r.cells, []) AS header
    FROM order_files f
    LEFT JOIN csv_rows r ON r.file_id = f.file_id AND r.record_no = 0
    WHERE ends_with(f.file_path, '.csv') AND NOT contains(f.file_path, '/')
),
csv_records AS (
    SELECT f.*, r.record_no, r.cells,
           list_transform(r.cells, lambda cell:
               if(cell IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, cell)) AS filled
    FROM csv_files f
    JOIN csv_rows r ON r.file_id = f.file_id AND r.record_no > 0
),
csv_texts AS (
    SELECT file_id, file_path, record_no,
           filled[list_position(header, 'numero_commande')] AS numero_commande,
           filled[list_position(header, 'commande_date')] AS commande_date,
           filled[list_position(header, 'revendeur_id')] AS revendeur_id,
           filled[list_position(header, 'region_id')] AS region_id,
           filled[list_position(header, 'product_id')] AS product_id,
           filled[list_position(header, 'quantity')] AS quantity,
           filled[list_position(header, 'unit_price')] AS unit_price,
           filled[list_position(header, 'commentaire')] AS commentaire
    FROM csv_records
)
