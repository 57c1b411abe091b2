SELECT count(*) AS products, count(*) FILTER (stock_actuel <= 0) AS ruptures,
       count(*) FILTER (stock_actuel BETWEEN 1 AND 10) AS faibles
FROM (
-- include: stock_status
)
