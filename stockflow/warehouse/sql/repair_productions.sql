WITH votes AS (
    SELECT *, count(*) AS n FROM wh_productions GROUP BY ALL
), winners AS (
    SELECT * EXCLUDE (n), (sum(n) OVER id)::BIGINT AS copies, count(*) OVER id AS versions
    FROM votes
    WINDOW id AS (PARTITION BY production_id)
    QUALIFY row_number() OVER (
        PARTITION BY production_id
        ORDER BY n DESC, product_id NULLS LAST, quantite_produite NULLS LAST, date_production NULLS LAST) = 1
)
SELECT * FROM winners ANTI JOIN src_production USING (production_id)
UNION ALL
SELECT s.*, copies, versions FROM src_production s JOIN winners USING (production_id)
