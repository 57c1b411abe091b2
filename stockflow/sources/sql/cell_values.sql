-- Every cell text of csv_records, with the value that each way of reading gives it.
cell_values AS (
    SELECT text, is_number,
           if(regexp_full_match(bare, '[+-]?\d+'), try_cast(bare AS BIGINT), NULL) AS strict_integer,
           if(regexp_full_match(bare, '[+-]?\d{1,8}(\.\d{1,2})?'),
              try_cast(bare AS DECIMAL(10,2)), NULL) AS strict_money,
           if(regexp_full_match(bare, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?') AND bare >= '0001',
              try_strptime(replace(bare, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']), NULL) AS strict_time,
           try_cast(trunc(number) AS BIGINT) AS lenient_integer,
           try_cast(round(number, 2) AS DECIMAL(10,2)) AS lenient_money
    FROM (
        SELECT text, trim(text, ' ') AS bare,
               regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
               if(is_number, try_cast(bare AS DECIMAL(38,18)), NULL) AS number
        FROM (SELECT unnest(cells) AS text FROM csv_records UNION SELECT '')
    )
)
