-- Replays each product's movements. The state is [stock, lost units, short movements].
WITH replayed AS (
    SELECT produit_id, -sum(least(quantite, 0))::BIGINT AS demanded,
           list_reduce(
               list([quantite] ORDER BY date_mouvement, quantite <= 0, mouvement_id),
               lambda s, q: [greatest(s[1] + q[1], 0), s[2] - least(s[1] + q[1], 0), s[3] + (s[1] + q[1] < 0)::INT],
               [0, 0, 0]::BIGINT[]) AS state
    FROM wh_mouvements GROUP BY produit_id
)
SELECT produit_id, demanded, state[2] AS lost_units, state[3] AS short_movements, state[1] AS closing_stock
FROM replayed
