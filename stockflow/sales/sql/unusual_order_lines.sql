WITH lines AS (
    SELECT feed_pos, product_id, quantity, unit_price FROM order_feed WHERE quantity > 0 AND unit_price > 0
), usual AS (
    SELECT product_id, list_sort(list(quantity))[(count(*) + 1) // 2] AS median_quantity,
           list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM lines GROUP BY product_id HAVING count(*) >= 10
)
SELECT *, quantity > 20 * median_quantity::HUGEINT AS odd_quantity,
       unit_price > 5 * median_price OR median_price > 5 * unit_price AS odd_price
FROM lines JOIN usual USING (product_id)
WHERE odd_quantity OR odd_price
