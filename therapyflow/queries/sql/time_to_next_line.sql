-- Kaplan-Meier curves of the time to the next line.
WITH observations AS (
    SELECT tumor, lot_tag, next_line_start IS NOT NULL AS is_event,
           (coalesce(next_line_start, line_end + 1) - line_start)::INT AS event_day
    FROM patient_lines
), steps AS (
    SELECT tumor, lot_tag, event_day, at_risk, count(*) AS events
    FROM (
        SELECT *, count(*) OVER (PARTITION BY tumor, lot_tag ORDER BY event_day DESC) AS at_risk
        FROM observations
    )
    WHERE is_event
    GROUP BY ALL
)
SELECT *, product(1 - events / at_risk) OVER (
    PARTITION BY tumor, lot_tag ORDER BY event_day
) AS survival
FROM steps
