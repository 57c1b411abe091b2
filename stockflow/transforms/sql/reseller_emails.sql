-- DuckDB lowers one character at a time; the two replacements add Unicode's rules for a final
-- sigma and a dotted capital I.
WITH lowered AS (
    SELECT *, lower(replace(regexp_replace(revendeur_name, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775)))
                  AS name
    FROM src_revendeur
)
SELECT revendeur_id, revendeur_name AS nom_revendeur,
       replace(name, ' ', '') || '@exemple.com' AS email_compact,
       regexp_replace(name, '[^a-z0-9]', '', 'g') || '@entreprise.example' AS email_alnum,
       replace(replace(replace(name, ' ', '.'), 'é', 'e'), 'è', 'e') || '@' || replace(name, ' ', '') || '.com'
           AS email_dotted
FROM lowered
