-- The first and the last target share of each entry.
SELECT analog_brand_name, indication, line_of_therapy_approved, patient_segment, entry_order,
       min(change_date) AS approval_date, max(s.market_share) AS entry_share,
       max(change_date) AS last_change_date, min(s.market_share) AS market_share
FROM entry_shares s
GROUP BY ALL
