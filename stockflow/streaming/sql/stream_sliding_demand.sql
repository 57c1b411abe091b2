SELECT product_id, date_trunc('week', commande_date)::DATE - days_back AS window_start,
       count(*) AS line_count, sum(quantity)::BIGINT AS units
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM order_feed)
WHERE product_id IS NOT NULL AND commande_date IS NOT NULL AND quantity > 0
GROUP BY ALL
