WITH moved AS (
    SELECT produit_id, date_mouvement::DATE AS on_day, sum(quantite) AS net, -sum(least(quantite, 0)) AS taken
    FROM wh_mouvements GROUP BY ALL
), calendar AS (
    SELECT produit_id,
           unnest(generate_series(min(on_day), (SELECT max(on_day) FROM moved), INTERVAL 1 DAY))::DATE AS on_day
    FROM moved GROUP BY produit_id
), every_day AS (
    SELECT *, greatest(sum(net) OVER (PARTITION BY produit_id ORDER BY on_day), 0) AS on_hand
    FROM calendar LEFT JOIN moved USING (produit_id, on_day)
)
SELECT produit_id, count(*) AS days_listed, count(*) FILTER (on_hand > 0) AS days_in_stock,
       sum(taken)::BIGINT AS units_out, avg(on_hand) AS average_stock,
       units_out / nullif(average_stock, 0) AS turnover
FROM every_day
GROUP BY produit_id
