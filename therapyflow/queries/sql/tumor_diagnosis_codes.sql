-- Each tumor's diagnosis codes in all their wordings.
SELECT DISTINCT s.tumor_group, replace(c.code, '.', '') AS diagnosis_code,
       c.short_description, c.long_description
FROM code_catalog c
JOIN code_ref r ON r.code_system = 'ICD10' AND replace(r.code, '.', '') = replace(c.code, '.', '')
JOIN tumor_scope s ON s.tumor_group = lower(r.tumor_group)
WHERE c.code_system = 'ICD10' AND r.code NOT IN ('', ' ')
