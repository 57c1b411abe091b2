WITH earners AS (
    SELECT product_id, sum(quantity * unit_price) AS revenue
    FROM order_feed SEMI JOIN src_produit USING (product_id)
    GROUP BY ALL HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no, sum(revenue) OVER best_first AS cumulative_revenue,
           sum(revenue) OVER () AS overall
    FROM earners
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (overall),
       CASE WHEN cumulative_revenue - revenue < overall * 0.80 THEN 'A'
            WHEN cumulative_revenue - revenue < overall * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
