SELECT * FROM wh_productions WHERE NOT EXISTS (FROM src_production)
UNION ALL
SELECT * FROM src_production
