-- Rows, different rows and different keys of the five reference tables.
SELECT table_name, count(r.code_system) AS row_count,
       count(DISTINCT r) FILTER (r.code_system IS NOT NULL) AS distinct_rows,
       count(DISTINCT code) AS distinct_keys
FROM (VALUES ('ndc_ref', 'NDC'), ('hcpcs_ref', 'HCPCS'), ('icd_ref', 'ICD10'))
    t (table_name, listed)
LEFT JOIN code_ref r ON r.code_system = t.listed
GROUP BY table_name
UNION ALL
SELECT 'analog_ref', count(*), count(DISTINCT a), count(DISTINCT analog_brand_name) FROM analogs a
UNION ALL
SELECT 'dos_ref', count(*), count(DISTINCT s), count(DISTINCT product_name) FROM supply_reference s
