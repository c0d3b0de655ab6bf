-- Each patient's runs, numbered and printed.
SELECT tumor, hvid, row_number() OVER (PARTITION BY hvid ORDER BY regimen_start)::INT AS run_no,
       regimen_start, array_to_string(products, '-') AS regimen, regimen_days, long_enough
FROM product_runs
