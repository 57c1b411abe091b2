WITH
-- include: csv_records
, required AS (
    SELECT ['numero_commande', 'commande_date', 'revendeur_id', 'product_id', 'quantity', 'unit_price'] AS names
)
SELECT file_id, file_path,
       coalesce(array_to_string(list_filter(names, lambda n: NOT list_contains(header, n)), ','), '')
           AS missing_columns,
       len(list_filter(header, lambda n: NOT list_contains(names, n) AND n != 'region_id'))::INT AS extra_columns,
       missing_columns = '' AS accepted
FROM csv_files, required
