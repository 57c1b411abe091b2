WITH sales AS (
    SELECT g.region_id, region_name, product_id, product_name, sum(quantity)::BIGINT AS units,
           sum(quantity * unit_price) AS revenue
    FROM order_feed
    JOIN src_produit USING (product_id)
    JOIN src_revendeur v USING (revendeur_id)
    JOIN src_region g ON g.region_id = v.region_id
    WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
)
SELECT region_id, (row_number() OVER (PARTITION BY region_id ORDER BY revenue DESC, product_id))::INT AS rank_no,
       * EXCLUDE (region_id)
FROM sales
QUALIFY rank_no <= 10
