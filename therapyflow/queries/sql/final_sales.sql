-- The final sales table, with market and peak shares.
WITH shared AS (
    SELECT s.*, ms_ref, sales / nullif(ms_ref, 0) AS market_share
    FROM multi_indication_split s
    LEFT JOIN (
        SELECT biomarker, lot_tag, calendar_quarter, sum(sales) AS ms_ref
        FROM multi_indication_split
        GROUP BY ALL
    ) USING (biomarker, lot_tag, calendar_quarter)
)
SELECT s.* REPLACE (
           array_to_string(
               [upper(word[1]) || lower(word[2:])
                FOR word IN string_split(mono_doublet_triplet, ' ')],
               ' '
           ) AS mono_doublet_triplet
       ),
       peak_share, calendar_quarter[1:4] AS year
FROM shared s
LEFT JOIN (
    SELECT analog, regimen, biomarker, lot_tag, max(market_share) AS peak_share
    FROM shared
    GROUP BY ALL
) USING (analog, regimen, biomarker, lot_tag)
