-- The brands followed in each tumor under study.
SELECT DISTINCT s.tumor_group, lower(a.analog_brand_name) AS brand
FROM analogs a JOIN tumor_scope s ON lower(a.tumor_group) = s.tumor_group
