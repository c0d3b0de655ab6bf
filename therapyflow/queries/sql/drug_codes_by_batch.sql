-- Each tumor's drug codes as of every delivery.
SELECT DISTINCT c.pt_batch_id, b.tumor_group, lpad(c.code, 11, '0') AS ndc_code,
       lower(c.level3) AS generic_name, lower(c.level4) AS brand_name
FROM code_catalog c
JOIN code_ref r ON r.code_system = 'NDC' AND lpad(r.code, 11, '0') = lpad(c.code, 11, '0')
JOIN tumor_brands b ON b.brand = lower(r.product)
WHERE c.code_system = 'NDC'
