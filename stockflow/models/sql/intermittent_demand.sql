WITH days AS (
    SELECT product_id, commande_date::DATE AS ordered_on, sum(quantity)::DOUBLE AS size,
           (ordered_on - lag(ordered_on) OVER (PARTITION BY product_id ORDER BY ordered_on))::DOUBLE AS gap
    FROM order_feed
    WHERE product_id IS NOT NULL AND commande_date IS NOT NULL AND quantity > 0
    GROUP BY product_id, ordered_on
)
SELECT *, smoothed_size / smoothed_gap AS daily_rate
FROM (
    SELECT product_id, count(*) AS demand_days,
           list_reduce(list(size ORDER BY ordered_on), lambda s, x: 0.9 * s + 0.1 * x) AS smoothed_size,
           list_reduce(list(gap ORDER BY ordered_on) FILTER (gap IS NOT NULL), lambda s, x: 0.9 * s + 0.1 * x)
               AS smoothed_gap
    FROM days GROUP BY product_id
)
