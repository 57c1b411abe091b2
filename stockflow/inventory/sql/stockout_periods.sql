WITH closings AS (
    SELECT DISTINCT produit_id, date_mouvement::DATE AS moved_on,
           sum(quantite) OVER (PARTITION BY produit_id ORDER BY date_mouvement::DATE) AS closing
    FROM wh_mouvements
), empty_days AS (
    SELECT *, min(if(closing > 0, moved_on, NULL)) OVER (PARTITION BY produit_id ORDER BY moved_on DESC) AS end_day
    FROM closings
    QUALIFY closing <= 0
)
SELECT produit_id, min(moved_on) AS start_day, end_day, (end_day - start_day)::INT AS days_out,
       min(closing)::BIGINT AS lowest_stock
FROM empty_days
GROUP BY produit_id, end_day
