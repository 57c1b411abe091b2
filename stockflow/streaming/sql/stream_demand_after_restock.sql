SELECT production_id, p.product_id, date_production, count(feed_pos) AS line_count,
       coalesce(sum(f.quantity), 0)::BIGINT AS units_ordered
FROM src_production p
LEFT JOIN (SELECT * FROM order_feed WHERE quantity > 0) f
    ON f.product_id = p.product_id AND f.commande_date::DATE BETWEEN date_production AND date_production + 6
GROUP BY ALL
