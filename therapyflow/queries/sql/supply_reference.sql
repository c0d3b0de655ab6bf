-- Default supply and grace days per catalogued name.
SELECT product_name, 30 AS days_supply, 30 AS grace_period
FROM (
    SELECT lower(level4) AS product_name FROM code_catalog WHERE code_system = 'NDC'
    UNION
    SELECT lower(level3) FROM code_catalog WHERE code_system = 'NDC'
)
