-- The wide against the long extract in the quarters that both cover.
WITH cells AS (
    UNPIVOT (SELECT pack_id, product, COLUMNS('^usd_mnf_q') FROM sales_wide WHERE country = 'US')
    ON COLUMNS('^usd_mnf_q') INTO NAME heading VALUE cell
), amounts AS (
    SELECT 'wide' AS layout, pack_id, lower(product) AS product,
           heading[-4:] || ' Q' || heading[-6] AS calendar_quarter,
           try_cast(cell AS DOUBLE) AS amount
    FROM cells
    WHERE regexp_full_match(cell, ' *-?[0-9]+(\.[0-9]+)? *')
    UNION ALL
    SELECT 'long', pack_id, lower(product), calendar_quarter[4:7] || ' ' || calendar_quarter[1:2],
           try_cast(digits AS DOUBLE)
    FROM (SELECT *, regexp_replace(usd_mnf, '[^A-Za-z0-9]', '', 'g') AS digits FROM sales_long)
    WHERE country = 'US' AND regexp_full_match(calendar_quarter, 'Q[1-4] [0-9]{4}')
      AND regexp_full_match(digits, '[0-9]+')
), marked AS (
    SELECT *,
           count(DISTINCT layout) OVER (PARTITION BY product, calendar_quarter, pack_id) AS layouts
    FROM amounts
    WHERE calendar_quarter BETWEEN '2017 Q3' AND '2018 Q4'
)
SELECT product, calendar_quarter, sum(amount) FILTER (layout = 'wide') AS wide_sales,
       sum(amount) FILTER (layout = 'long') AS long_sales,
       long_sales / nullif(wide_sales, 0) AS ratio,
       count(DISTINCT pack_id) FILTER (layout = 'wide' AND layouts = 1) AS wide_only_packs,
       count(DISTINCT pack_id) FILTER (layout = 'long' AND layouts = 1) AS long_only_packs
FROM marked
GROUP BY product, calendar_quarter
