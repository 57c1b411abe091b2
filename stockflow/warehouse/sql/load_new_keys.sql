SELECT *, 'stored' AS origin FROM wh_productions
UNION ALL
SELECT *, 'new' FROM src_production ANTI JOIN wh_productions USING (production_id)
