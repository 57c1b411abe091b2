WITH lines AS (
    SELECT v.region_id, date_trunc('month', commande_date)::DATE AS month_start, quantity, unit_price,
           commande_date::DATE || numero_commande AS order_key
    FROM order_feed JOIN src_revendeur v USING (revendeur_id)
    WHERE commande_date IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
)
SELECT ['region_month', 'region', 'month', 'total'][grouping(region_id, month_start) + 1] AS grain,
       region_id, month_start, count(DISTINCT order_key) AS order_count, sum(quantity)::BIGINT AS units,
       sum(quantity * unit_price) AS revenue
FROM lines
GROUP BY CUBE (region_id, month_start) HAVING count(*) > 0
