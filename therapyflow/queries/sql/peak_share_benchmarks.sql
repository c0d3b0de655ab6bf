-- Peak shares and the time taken to reach them.
WITH shares AS (
    SELECT *, max(market_share) OVER (PARTITION BY analog, regimen, biomarker, lot_tag) AS peak,
           market_share >= peak - 1e-9 AS at_peak,
           year::INT * 4 + calendar_quarter[7]::INT AS number
    FROM sales_export
    WHERE regimen IS NOT NULL AND lot_tag IS NOT NULL AND market_share > 0
)
SELECT analog, regimen, biomarker, lot_tag, max(market_share) AS peak_share,
       min(calendar_quarter) AS first_quarter,
       min(calendar_quarter) FILTER (at_peak) AS peak_quarter,
       min(number) FILTER (at_peak) - min(number) AS quarters_to_peak,
       count(DISTINCT calendar_quarter)::INT AS active_quarters, sum(sales) AS total_sales
FROM shares
GROUP BY 1, 2, 3, 4
