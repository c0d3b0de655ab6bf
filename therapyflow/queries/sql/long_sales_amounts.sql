-- The kept rows of the long sales extract, with their readable amounts.
SELECT product, calendar_quarter[4:7] || ' ' || calendar_quarter[1:2] AS calendar_quarter,
       if(regexp_full_match(digits, '[0-9]+'), try_cast(digits AS DOUBLE), NULL) AS amount
FROM (SELECT *, regexp_replace(usd_mnf, '[^A-Za-z0-9]', '', 'g') AS digits FROM sales_long)
WHERE country = 'US' AND regexp_full_match(calendar_quarter, 'Q[1-4] [0-9]{4}')
