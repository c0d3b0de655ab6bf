-- Lines of therapy over each patient's matched runs.
WITH compared AS (
    SELECT *, lag(approved) OVER in_order AS earlier,
           lag(regimen_days) OVER in_order AS earlier_days
    FROM matched_runs JOIN tumor_scope ON tumor_group = tumor
    WHERE approved IS NOT NULL
    WINDOW in_order AS (PARTITION BY hvid ORDER BY regimen_start)
), flagged AS (
    SELECT hvid, regimen_start,
           coalesce(NOT list_has_any(approved, earlier)
                    OR (earlier_days >= new_lot_days AND NOT list_has_all(earlier, approved)),
                    false)::INT AS new_lot_flag
    FROM compared
), numbered AS (
    SELECT *, 1 + sum(new_lot_flag) OVER (PARTITION BY hvid ORDER BY regimen_start)::INT AS lot
    FROM flagged
)
SELECT tumor, hvid, regimen_start, regimen, regimen_days, new_lot_flag, lot,
       CASE WHEN lot = 1 THEN '1L' WHEN lot > 1 THEN '2L+' END AS lot_tag
FROM regimen_match LEFT JOIN numbered USING (hvid, regimen_start)
