-- Patients per tumor at every stage.
WITH stages (tumor, hvid, stage) AS (
    SELECT tumor_group, hvid, unnest(['selected', source]) FROM patient_selection
    UNION SELECT tumor, hvid, 'indicated' FROM patient_indication
    UNION SELECT tumor, hvid, 'treated' FROM product_claims
    UNION SELECT tumor, hvid, 'regimen' FROM regimen_match
    UNION SELECT tumor, hvid, 'matched' FROM regimen_match WHERE matched
    UNION SELECT tumor, hvid, 'labelled' FROM labelled_regimens WHERE match_tag = 'match'
)
SELECT tumor_group AS tumor,
       count(hvid) FILTER (stage = 'selected') AS selected,
       count(hvid) FILTER (stage = 'RX') AS by_rx,
       count(hvid) FILTER (stage = 'MX') AS by_mx,
       count(hvid) FILTER (stage = 'PX') AS by_px,
       count(hvid) FILTER (stage = 'indicated') AS indicated,
       count(hvid) FILTER (stage = 'treated') AS treated,
       count(hvid) FILTER (stage = 'regimen') AS with_regimen,
       count(hvid) FILTER (stage = 'matched') AS with_match,
       count(hvid) FILTER (stage = 'labelled') AS with_label
FROM tumor_scope LEFT JOIN stages ON stages.tumor = tumor_group
GROUP BY tumor_group
