-- Known national sales in whole cents, summed as decimals.
WITH cells AS (
    UNPIVOT (SELECT product, COLUMNS('usd_mnf_') FROM sales_wide WHERE country = 'US')
    ON COLUMNS('usd_mnf_') INTO NAME heading VALUE cell
), amounts AS (
    SELECT product,
           heading[-4:] || ' Q' || CASE WHEN heading LIKE 'sales%' THEN heading[-7:-6]::INT // 3
                                        ELSE heading[-6]::INT END AS calendar_quarter,
           cell
    FROM cells
    WHERE calendar_quarter <= '2017 Q2'
    UNION ALL
    SELECT product, calendar_quarter[4:7] || ' ' || calendar_quarter[1:2],
           regexp_replace(usd_mnf, '[^A-Za-z0-9]', '', 'g')
    FROM sales_long
    WHERE country = 'US' AND regexp_full_match(calendar_quarter, 'Q[1-4] [0-9]{4}')
)
SELECT lower(product) AS analog, calendar_quarter,
       (round(sum(try_cast(cell AS DECIMAL(38, 18))), 2) * 100)::HUGEINT AS national_cents
FROM amounts
WHERE regexp_full_match(cell, ' *-?[0-9]+(\.[0-9]+)? *')
GROUP BY ALL
