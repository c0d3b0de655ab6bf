-- What combining adds to the historical sales of each biomarker.
WITH original AS (
    SELECT lower(indication) AS biomarker, count(*) AS sales_rows,
           coalesce(sum(sales_final), 0) AS sales
    FROM historical_sales
    GROUP BY 1
), combined AS (
    SELECT biomarker, count(*) AS booked_rows, sum(sales) AS booked
    FROM combined_sales
    WHERE origin = 'history'
    GROUP BY 1
)
SELECT original.*, booked_rows // sales_rows AS tumors, booked - sales AS excess
FROM original JOIN combined USING (biomarker)
WHERE booked_rows > sales_rows
