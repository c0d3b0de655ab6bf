-- Average share of market sales by order of entry and number of competitors.
SELECT competitors::INT AS competitors, entry_order, count(*) AS observations,
       count(DISTINCT [indication, line_of_therapy_approved, patient_segment]) AS markets,
       avg(sales_share) AS mean_share
FROM market_sales_shares
JOIN (
    SELECT DISTINCT analog_brand_name, indication, line_of_therapy_approved, patient_segment,
           entry_order
    FROM entry_shares
) USING (analog_brand_name, indication, line_of_therapy_approved, patient_segment)
GROUP BY 1, 2
