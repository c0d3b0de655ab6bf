-- Live, dated claim rows of all deliveries, once per product that they name.
WITH dated AS (
    SELECT *, lpad(ndc_code, 11, '0') AS drug_code
    FROM stacked_feeds
    WHERE logical_delete_reason IS NULL AND date_service IS NOT NULL
), drugs AS (
    SELECT DISTINCT lpad(code, 11, '0') AS drug_code,
           CASE WHEN chemo_non_chemo = 'Chemo' THEN 'chemo'
                WHEN aromatase_inhibitor = 'Yes' THEN 'ai' ELSE lower(product) END AS name
    FROM code_ref
    WHERE code_system = 'NDC' AND name IS NOT NULL
), procedures AS (
    SELECT DISTINCT code AS procedure_code,
           if(chemo_non_chemo = 'Chemo', 'chemo', lower(coalesce(product, molecule_name))) AS name
    FROM code_ref
    WHERE code_system = 'HCPCS' AND name IS NOT NULL
), named AS (
    SELECT dated.*, name FROM dated JOIN drugs USING (drug_code)
    UNION ALL
    SELECT rest.*, name
    FROM (SELECT * FROM dated ANTI JOIN drugs USING (drug_code)) rest
    JOIN procedures USING (procedure_code)
)
SELECT pt_batch_id, hvid, claim_id, source, date_service, name AS product,
       coalesce(try_cast(regexp_extract(days_supply, '^ *([0-9]{1,3})(\.[0-9]+)? *$', 1) AS INT),
                30) AS days_supply
FROM named
