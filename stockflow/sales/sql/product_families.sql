WITH RECURSIVE
-- include: order_items
, links AS (
    SELECT unnest([product_a, product_b]) AS one, unnest([product_b, product_a]) AS other
    FROM (
-- include: products_ordered_together
    )
    WHERE 5 * orders_both >= orders_a + orders_b - orders_both
), reached AS (
    SELECT product_id, product_id AS relative FROM order_items
    UNION
    SELECT product_id, other FROM reached JOIN links ON one = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
