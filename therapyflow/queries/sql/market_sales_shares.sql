-- Each entry's share of its market's sales, in the quarters that have any.
SELECT *, count(*) OVER market AS competitors,
       coalesce(sales_final, 0) / sum(sales_final) OVER market AS sales_share
FROM historical_sales
WINDOW market AS (PARTITION BY indication, line_of_therapy_approved, patient_segment, quarter)
QUALIFY sum(sales_final) OVER market > 0
