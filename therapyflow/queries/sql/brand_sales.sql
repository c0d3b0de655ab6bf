-- Known national sales per lower-cased product and quarter.
SELECT lower(product) AS analog, calendar_quarter, sum(sales) AS tot_sales
FROM national_sales
WHERE product IS NOT NULL AND sales IS NOT NULL
GROUP BY ALL
