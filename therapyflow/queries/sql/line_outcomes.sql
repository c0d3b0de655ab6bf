-- How each line ended within its patient's period of observation.
SELECT tumor, l.hvid, lot, line_start, (line_start - period_start)::INT AS lookback_days,
       CASE WHEN period_start IS NULL THEN 'unobserved'
            WHEN next_line_start <= period_end THEN 'next_line'
            WHEN period_end > line_end THEN 'stopped'
            WHEN is_open THEN 'open' ELSE 'lost' END AS outcome,
       CASE WHEN outcome = 'next_line' THEN next_line_start
            WHEN outcome = 'stopped' THEN line_end
            WHEN outcome IN ('open', 'lost') THEN greatest(period_end, line_start)
       END AS outcome_date
FROM patient_lines l
ASOF LEFT JOIN observation_periods p ON l.hvid = p.hvid AND line_start >= period_start
