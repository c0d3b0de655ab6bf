-- Allocated against national sales per brand and quarter.
WITH allocated AS (
    SELECT analog, calendar_quarter, sum(sales) FILTER (origin = 'claims') AS claims,
           sum(sales) FILTER (origin = 'history') AS history
    FROM final_sales
    GROUP BY ALL
)
SELECT analog, calendar_quarter, tot_sales AS national_sales,
       coalesce(claims, 0) AS claims_sales, coalesce(history, 0) AS history_sales,
       CASE WHEN tot_sales IS NULL THEN 'no_national'
            WHEN abs(claims_sales + history_sales - tot_sales) <= 1e-6 * abs(tot_sales)
                THEN 'balanced'
            WHEN claims_sales + history_sales > tot_sales THEN 'over' ELSE 'under' END AS status
FROM allocated
FULL JOIN (FROM brand_sales SEMI JOIN allocated USING (analog)) USING (analog, calendar_quarter)
