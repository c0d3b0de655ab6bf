-- Rows and totals of the tables that a refresh writes.
SELECT 'sales_ingest' AS job, count(*) AS row_count, sum(sales) AS total FROM national_sales
UNION ALL SELECT 'patient_selection', count(*), NULL FROM patient_selection
UNION ALL SELECT 'claims_selection', count(*), NULL FROM claims_selection
UNION ALL SELECT 'regimen_output', count(*), sum(regimen_days)::DOUBLE FROM regimen_output
UNION ALL SELECT 'historical_sales_split', count(*), sum(sales_final) FROM historical_sales
UNION ALL SELECT 'sales_allocation', count(*), sum(sales) FROM final_sales
UNION ALL SELECT 'sales_export', count(*), sum(sales) FROM sales_export
