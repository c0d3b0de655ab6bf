-- Periods of continuous cover under the standard grace period.
SELECT * EXCLUDE (grace_period) FROM episodes_by_grace_period WHERE grace_period = 30
