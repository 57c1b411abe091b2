WITH RECURSIVE
-- include: order_items
, contained AS (
    SELECT order_key, [product_id] AS products FROM order_items
    UNION ALL
    SELECT order_key, list_append(products, product_id) AS larger
    FROM contained JOIN order_items USING (order_key)
    WHERE product_id > products[-1] AND len(products) < 4
    QUALIFY count(*) OVER (PARTITION BY larger)
        >= (SELECT greatest(5, ceil(count(DISTINCT order_key) / 2000)) FROM order_items)
)
SELECT array_to_string(products, ',') AS bundle, len(products)::INT AS bundle_size, count(*) AS order_count
FROM contained
WHERE len(products) > 1
GROUP BY products
