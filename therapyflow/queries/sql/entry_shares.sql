-- Target shares: an entry's own share, reduced by every later entrant up to the date.
WITH ordered AS (
    SELECT *, [indication, line_of_therapy_approved, patient_segment] AS market,
           row_number() OVER (
               PARTITION BY indication, line_of_therapy_approved, patient_segment
               ORDER BY approval_date, analog_brand_name
           )::INT AS entry_order
    FROM launch_entries
    WHERE in_window
), entrants AS (
    SELECT *, CASE WHEN entry_order = 1 THEN [1, 1, 1]
                   WHEN efficacy_vs_previous_entrant = 'Better' THEN [0.4, 7, 2]
                   WHEN efficacy_vs_previous_entrant = 'Lower' THEN [0.1, 4, 4]
                   ELSE [0.25, 5, 3] END::DOUBLE[] AS profile
    FROM ordered
)
SELECT e.analog_brand_name, e.indication, e.line_of_therapy_approved, e.patient_segment,
       d.change_date, e.entry_order,
       product(if(k.entry_order = e.entry_order, k.profile[1], 1 - k.profile[1])) AS market_share,
       e.profile[2]::BIGINT AS uptake_curve, e.profile[3]::INT AS time_to_peak
FROM entrants e
JOIN (SELECT DISTINCT market, approval_date AS change_date FROM entrants) d ON d.market = e.market
JOIN entrants k
    ON k.market = e.market AND k.entry_order >= e.entry_order AND k.approval_date <= d.change_date
GROUP BY ALL
