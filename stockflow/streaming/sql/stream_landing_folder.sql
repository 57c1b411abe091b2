WITH
-- include: csv_records
, judged AS (
    SELECT u.file_id, u.file_path,
           CASE WHEN header IS NULL THEN 'ignored'
                WHEN u.file_id > min(f.file_id) OVER (PARTITION BY file_text) THEN 'duplicate'
                WHEN list_has_all(header, ['numero_commande', 'commande_date', 'revendeur_id', 'product_id',
                                           'quantity', 'unit_price']) THEN 'staged'
                ELSE 'refused' END AS outcome
    FROM order_files u LEFT JOIN csv_files f ON f.file_id = u.file_id
)
SELECT j.*, count(record_no) FILTER (outcome = 'staged') AS staged_records
FROM judged j LEFT JOIN csv_records r ON r.file_id = j.file_id
GROUP BY ALL
