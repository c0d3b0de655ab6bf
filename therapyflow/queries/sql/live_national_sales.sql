-- The streamed national sales, once all files have arrived.
SELECT product, calendar_quarter, sum(amount) AS sales, count(*) AS row_count,
       count(*) - count(amount) AS unreadable_rows
FROM long_sales_amounts
GROUP BY ALL
