-- All rows of both claim feeds in one layout.
SELECT *, 'MX' AS source FROM medical_claims
UNION ALL BY NAME
SELECT *, 'RX' AS source FROM pharmacy_claims
