WITH
-- include: csv_records
,
-- include: cell_values
, spellings AS (
    SELECT column_name, coalesce(cells[list_position(header, column_name)], '') AS text, count(*) AS records
    FROM (SELECT *, unnest(['revendeur_id', 'quantity', 'unit_price']) AS column_name FROM csv_records)
    GROUP BY ALL
), readings AS (
    SELECT *, if(column_name = 'unit_price', lenient_money, lenient_integer::DECIMAL(38,2)) AS reading
    FROM spellings JOIN cell_values USING (text)
)
SELECT column_name, text AS raw_text, reading IS NOT NULL AS readable, coalesce(reading, 0) AS coerced, records
FROM readings
