WITH RECURSIVE texts AS (
    SELECT product_id, regexp_replace(lower(strip_accents(product_name)), '[^a-z0-9]', '', 'g') AS text
    FROM src_produit
), links AS (
    SELECT a.product_id AS one, b.product_id AS other
    FROM texts a JOIN texts b ON abs(length(a.text) - length(b.text)) <= 1
    WHERE a.text != '' AND b.text != '' AND levenshtein(a.text, b.text) <= 1
), reached AS (
    SELECT product_id, product_id AS twin FROM texts
    UNION
    SELECT product_id, other FROM reached JOIN links ON one = twin
)
SELECT r.product_id, min(twin) AS master_id, count(DISTINCT twin) AS group_size,
       coalesce(sum(quantity), 0)::BIGINT AS group_produced
FROM reached r LEFT JOIN src_production p ON p.product_id = twin
GROUP BY r.product_id
