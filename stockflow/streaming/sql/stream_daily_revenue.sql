SELECT v.region_id, commande_date::DATE AS order_day, count(*) AS line_count,
       coalesce(sum(quantity * unit_price), 0) AS revenue,
       count(*) FILTER (received_at::DATE - commande_date::DATE > 7) AS late_lines
FROM order_feed JOIN src_revendeur v USING (revendeur_id)
WHERE commande_date IS NOT NULL
GROUP BY ALL
