-- Each tumor's procedure codes as of every delivery.
SELECT DISTINCT c.pt_batch_id, b.tumor_group, replace(c.code, '.', '') AS procedure_code,
       c.short_description, c.long_description
FROM code_catalog c
JOIN code_ref r ON r.code_system = 'HCPCS' AND replace(r.code, '.', '') = replace(c.code, '.', '')
JOIN tumor_brands b ON b.brand = lower(r.product)
WHERE c.code_system = 'HCPCS'
