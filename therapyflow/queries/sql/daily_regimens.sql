-- The printed regimen of each patient and treated day.
SELECT tumor, hvid, svc_date, array_to_string(products, '-') AS regimen,
       len(products)::INT AS drug_count
FROM daily_products
