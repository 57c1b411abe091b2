SELECT numero_commande, count(DISTINCT revendeur_id) AS resellers,
       count(DISTINCT commande_date::DATE) AS order_days, count(DISTINCT commande_date) AS order_times,
       count(*) AS line_count, min(feed_pos) AS first_pos,
       CASE WHEN resellers > 1 THEN 'reseller' WHEN order_days > 1 THEN 'day' ELSE 'time' END AS conflict_kind
FROM order_feed
WHERE numero_commande IS NOT NULL
GROUP BY numero_commande HAVING resellers > 1 OR order_times > 1
