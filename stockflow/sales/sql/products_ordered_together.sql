WITH
-- include: order_items
, counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM order_items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_key) FROM order_items) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.order_key = b.order_key AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3
