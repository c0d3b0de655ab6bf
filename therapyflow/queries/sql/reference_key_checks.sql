-- Keys, and keys with several values, of every lookup.
WITH pairs (check_name, key, value) AS (
    SELECT 'diagnosis', [replace(code, '.', '')],
           [lower(short_description), lower(long_description)]
    FROM code_catalog JOIN current_batch USING (pt_batch_id)
    WHERE code_system = 'ICD10'
    UNION
    SELECT 'supply', [product_name], [days_supply::VARCHAR, grace_period::VARCHAR]
    FROM supply_reference
    UNION
    SELECT 'regimen', [tumor, regimen, line_of_therapy_approved],
           [biomarker, patient_segment, analog_molecule_name, label_count::VARCHAR]
    FROM reference_regimens
    UNION
    SELECT 'sales', [lower(product), calendar_quarter], [product] FROM national_sales
    UNION
    SELECT 'route', [lower(analog_brand_name)], [route_of_administration] FROM analogs
    UNION
    SELECT 'mechanism', [tumor, analog_molecule_name, biomarker, patient_segment, lot_tag],
           [class_of_moa]
    FROM mechanism_list
    UNION
    SELECT 'drug_code', [lpad(code, 11, '0')], [lower(product)]
    FROM code_ref
    WHERE code_system = 'NDC'
    UNION
    SELECT 'incidence',
           [lower(tumor_group), lower(indication), lower(line_of_therapy_approved),
            lower(patient_segment)],
           [(i.incidence + 0)::VARCHAR]
    FROM incidence i
), keys AS (
    SELECT check_name, key, count(*) AS variants
    FROM pairs
    WHERE list_count(key) = len(key) AND (len(value) > 1 OR value[1] IS NOT NULL)
    GROUP BY ALL
)
SELECT check_name, count(key) AS key_count, count(key) FILTER (variants > 1) AS duplicate_keys,
       duplicate_keys = 0 AS passed
FROM unnest(
    ['diagnosis', 'supply', 'regimen', 'sales', 'route', 'mechanism', 'drug_code', 'incidence']
) names (check_name)
LEFT JOIN keys USING (check_name)
GROUP BY check_name
