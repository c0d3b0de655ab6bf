-- Sales by quarters since a brand's first approval.
WITH aligned AS (
    SELECT analog, calendar_quarter,
           ((calendar_quarter[1:4]::INT - year(launch)) * 4
            + calendar_quarter[7]::INT - quarter(launch))::INT AS quarter_no,
           tot_sales AS sales
    FROM brand_sales
    JOIN (
        SELECT lower(analog_brand_name) AS analog, min(approval_date) AS launch
        FROM launches
        GROUP BY 1
    ) USING (analog)
    WHERE year(launch) >= 1998 AND quarter_no >= 0
)
SELECT *, sales / max(sales) OVER (PARTITION BY analog) AS peak_fraction
FROM aligned
QUALIFY max(sales) OVER (PARTITION BY analog) > 0
