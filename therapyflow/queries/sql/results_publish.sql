-- Each tumor's figures across the result tables of a refresh.
WITH facts AS (
    SELECT tumor_group AS tumor, hvid FROM patient_selection
    UNION ALL BY NAME SELECT tumor_group AS tumor, claim_id FROM claims_selection
    UNION ALL BY NAME SELECT tumor, regimen_days FROM regimen_output
    UNION ALL BY NAME SELECT tumor, origin, sales FROM final_sales
)
SELECT tumor, count(DISTINCT hvid) AS patients, count(claim_id) AS claim_rows,
       coalesce(sum(regimen_days), 0)::BIGINT AS regimen_days, count(origin) AS sales_rows,
       sum(if(origin = 'claims', sales, 0)) AS claims_sales,
       sum(if(origin = 'history', sales, 0)) AS history_sales
FROM facts
GROUP BY tumor
