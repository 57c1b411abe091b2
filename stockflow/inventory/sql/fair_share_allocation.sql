WITH claims AS (
    SELECT product_id, revendeur_id, sum(quantity)::BIGINT AS demanded,
           (SELECT greatest(sum(p.quantity), 0) FROM src_production p WHERE p.product_id = f.product_id) AS supply
    FROM order_feed f
    WHERE product_id IS NOT NULL AND revendeur_id IS NOT NULL AND quantity > 0
    GROUP BY product_id, revendeur_id
), judged AS (
    SELECT *, supply >= (SELECT sum(least(o.demanded, c.demanded)) FROM claims o WHERE o.product_id = c.product_id)
                  AS served
    FROM claims c
), shared AS (
    SELECT *, supply - sum(if(served, demanded, 0)) OVER (PARTITION BY product_id) AS rest,
           count(*) OVER (PARTITION BY product_id, served) AS sharers,
           row_number() OVER (PARTITION BY product_id, served ORDER BY revendeur_id) AS turn
    FROM judged
)
SELECT product_id, revendeur_id, demanded,
       if(served, demanded, rest // sharers + (turn <= rest % sharers)::INT)::BIGINT AS allocated
FROM shared
