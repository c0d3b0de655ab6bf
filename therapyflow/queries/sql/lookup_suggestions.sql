-- Every missed key against every listed one of about its length. DuckDB counts edits of bytes, so
-- the characters of a pair beyond ASCII are first replaced by control characters.
WITH sought (lookup, key) AS (
    SELECT 'mechanism', tumor || '|' || analog_molecule_name || '|' || biomarker || '|'
                        || patient_segment || '|' || lot_tag
    FROM missing_mechanisms
    UNION
    SELECT 'incidence', lower(tumor_group || '|' || indication || '|' || line_of_therapy_approved
                              || '|' || patient_segment)
    FROM launch_entries
    UNION SELECT 'sales', lower(analog_brand_name) FROM launches
    UNION SELECT 'sales', lower(analog_brand_name) FROM analogs
), listed (lookup, suggestion) AS (
    SELECT 'mechanism', tumor || '|' || analog_molecule_name || '|' || biomarker || '|'
                        || patient_segment || '|' || lot_tag
    FROM mechanism_list
    WHERE class_of_moa IS NOT NULL
    UNION
    SELECT 'incidence', lower(tumor_group || '|' || indication || '|' || line_of_therapy_approved
                              || '|' || patient_segment)
    FROM incidence
    WHERE isfinite(incidence)
    UNION SELECT 'sales', analog FROM brand_sales
), missed (lookup, missed_key) AS (
    FROM sought WHERE key IS NOT NULL EXCEPT FROM listed
), pairs AS (
    SELECT *, list_distinct(regexp_extract_all(missed_key || suggestion, '[^\x00-\x7F]')) AS wide,
           array_to_string(wide, '') AS old,
           array_to_string(list_transform(wide, lambda c, at_: chr(at_::INT)), '') AS new
    FROM missed JOIN listed USING (lookup)
    WHERE abs(length(missed_key) - length(suggestion)) <= 2
), near AS (
    SELECT lookup, missed_key, suggestion,
           levenshtein(translate(missed_key, old, new), translate(suggestion, old, new))::INT
               AS distance
    FROM pairs
    WHERE distance <= 2
)
FROM missed LEFT JOIN near USING (lookup, missed_key)
