-- Yearly sales, share and growth per tumor and mechanism.
WITH yearly AS (
    SELECT tumor, class_of_moa, year, sum(sales) AS sales, count(DISTINCT analog) AS brands
    FROM sales_export
    GROUP BY ALL
)
SELECT y.*, y.sales / nullif(sum(y.sales) OVER (PARTITION BY y.tumor, y.year), 0) AS tumor_share,
       y.sales / nullif(b.sales, 0) AS growth_factor
FROM yearly y
LEFT JOIN yearly b
    ON b.tumor IS NOT DISTINCT FROM y.tumor AND b.class_of_moa IS NOT DISTINCT FROM y.class_of_moa
   AND b.year::INT = y.year::INT - 1
