WITH
-- include: csv_records
, formats(place, date_format, shape, as_iso) AS (
    VALUES (1, 'yyyy-MM-dd', '(\d{4})-(\d\d)-(\d\d)', '\1-\2-\3'),
           (2, 'yyyy/MM/dd', '(\d{4})/(\d\d)/(\d\d)', '\1-\2-\3'),
           (3, 'yyyyMMdd', '(\d{4})(\d\d)(\d\d)', '\1-\2-\3'),
           (4, 'MM/dd/yyyy', '(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2'),
           (5, 'dd/MM/yyyy', '(\d\d)/(\d\d)/(\d{4})', '\3-\2-\1')
), readings AS (
    SELECT text, place, date_format, replace(regexp_replace(bare, shape, as_iso), 'T', ' ') AS iso,
           if(iso >= '0001', try_strptime(iso, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']), NULL) AS time
    FROM (SELECT DISTINCT commande_date AS text, trim(commande_date, ' ') AS bare FROM csv_texts)
    JOIN formats ON regexp_full_match(bare, shape || '([ T]\d\d:\d\d:\d\d)?')
), verdicts AS (
    SELECT text, arg_min(time, place) FILTER (time IS NOT NULL) AS first_time,
           arg_min(date_format, place) FILTER (time IS NOT NULL) AS date_format, count(DISTINCT time) AS times
    FROM readings
    GROUP BY text
)
SELECT file_id, record_no, t.commande_date AS raw_text, first_time AS commande_date, date_format,
       CASE WHEN t.commande_date IS NULL THEN 'missing' WHEN times > 0 THEN 'parsed'
            WHEN times = 0 THEN 'impossible' ELSE 'unreadable' END AS outcome,
       coalesce(times > 1, false) AS ambiguous
FROM csv_texts t LEFT JOIN verdicts ON text = t.commande_date
