-- Current claim rows that fail a test, with the reasons.
SELECT source, claim_id, hvid, date_service, ndc_code, days_supply, concat_ws(
    ',',
    if(trim(coalesce(hvid, ''), ' ') = '', 'no_patient', NULL),
    if(date_service IS NULL, 'no_date', NULL),
    if(year(date_service) < 1901 OR strftime(date_service, '%Y%m%d') > pt_batch_id,
       'odd_date', NULL),
    if(NOT regexp_full_match(ndc_code, '[0-9]{1,11}'), 'bad_ndc', NULL),
    if(NOT regexp_full_match(days_supply, ' *[0-9]{1,3}(\.[0-9]+)? *'), 'bad_supply', NULL)
) AS reasons
FROM current_claims
WHERE reasons <> ''
