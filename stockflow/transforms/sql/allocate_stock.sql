WITH draws AS (
    SELECT product_id,
           ('0x' || md5('42:' || production_id || ':' || revendeur_id)[:8])::BIGINT
               % (greatest(1, quantity // (SELECT count(*) FROM src_revendeur)) + 3) AS units
    FROM src_production, src_revendeur
), handed_out AS (
    SELECT product_id, count(*) AS stock_rows, sum(units) AS allocated FROM draws WHERE units > 0 GROUP BY ALL
)
SELECT product_id AS produit_id, produced, coalesce(stock_rows, 0) AS stock_rows,
       coalesce(allocated, 0)::BIGINT AS allocated
FROM (SELECT product_id, sum(quantity)::BIGINT AS produced FROM src_production GROUP BY ALL)
LEFT JOIN handed_out USING (product_id)
