-- Sales of the long extract with and without minus signs and decimal points, where they differ.
WITH amounts AS (
    SELECT product, calendar_quarter[4:7] || ' ' || calendar_quarter[1:2] AS calendar_quarter,
           regexp_replace(usd_mnf, '[^A-Za-z0-9]', '', 'g') AS digits,
           regexp_replace(usd_mnf, '[^A-Za-z0-9.-]', '', 'g') AS number
    FROM sales_long
    WHERE country = 'US' AND regexp_full_match(calendar_quarter, 'Q[1-4] [0-9]{4}')
)
SELECT product, calendar_quarter,
       sum(if(regexp_full_match(digits, '[0-9]+'), try_cast(digits AS DOUBLE), 0)) AS sales,
       sum(if(regexp_full_match(number, '-?[0-9]+(\.[0-9]+)?'), try_cast(number AS DOUBLE), 0))
           AS signed_sales,
       sales - signed_sales AS excess
FROM amounts
GROUP BY product, calendar_quarter
HAVING abs(excess) > 0.005
