-- US sales per product and quarter from all extracts.
WITH cells AS (
    UNPIVOT (SELECT product, COLUMNS('usd_mnf_') FROM sales_wide WHERE country = 'US')
    ON COLUMNS('usd_mnf_') INTO NAME heading VALUE cell
), wide AS (
    SELECT product,
           heading[-4:] || ' Q' || CASE WHEN heading LIKE 'sales%' THEN heading[-7:-6]::INT // 3
                                        ELSE heading[-6]::INT END AS calendar_quarter,
           if(regexp_full_match(cell, ' *-?[0-9]+(\.[0-9]+)? *'), try_cast(cell AS DOUBLE), NULL)
               AS amount
    FROM cells
)
SELECT product, calendar_quarter, sum(amount) AS sales
FROM (FROM wide WHERE calendar_quarter <= '2017 Q2' UNION ALL FROM long_sales_amounts)
GROUP BY ALL
