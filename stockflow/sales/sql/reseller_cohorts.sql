WITH activity AS (
    SELECT revendeur_id, date_trunc('month', date_commande)::DATE AS active_in FROM wh_commandes
    UNION
    SELECT revendeur_id, date_trunc('month', commande_date)::DATE FROM order_feed
), members AS (
    SELECT revendeur_id, min(active_in) AS cohort_month, count(*) OVER (PARTITION BY min(active_in)) AS cohort_size
    FROM activity SEMI JOIN src_revendeur USING (revendeur_id)
    GROUP BY revendeur_id
)
SELECT cohort_month, datediff('month', cohort_month, active_in)::INT AS months_since,
       count(*) AS active_resellers, cohort_size, count(*) / cohort_size AS retention
FROM activity JOIN members USING (revendeur_id)
WHERE active_in IS NOT NULL
GROUP BY cohort_month, active_in, cohort_size
