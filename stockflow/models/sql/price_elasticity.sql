WITH points AS (
    SELECT product_id, unit_price, ln(quantity) AS y, ln(unit_price::DOUBLE / cout_unitaire::DOUBLE) AS x
    FROM order_feed JOIN src_produit USING (product_id)
    WHERE quantity > 0 AND unit_price > 0 AND unit_price BETWEEN 0.5 * cout_unitaire AND 2 * cout_unitaire
)
SELECT product_id, count(*) AS line_count, exp(regr_intercept(y, x)) AS base_quantity,
       pow(0.9, regr_slope(y, x)) AS discount_factor
FROM points
GROUP BY product_id HAVING count(*) >= 30 AND max(unit_price) >= 1.05 * min(unit_price)
