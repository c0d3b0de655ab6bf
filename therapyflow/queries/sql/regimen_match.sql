-- Runs before and after removing supportive products.
SELECT tumor, hvid, regimen_start, regimen_days, array_to_string(products, '-') AS regimen_original,
       array_to_string(coalesce(approved, products), '-') AS regimen,
       approved IS NOT NULL AS matched
FROM matched_runs
