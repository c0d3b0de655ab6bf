-- Each entry's part of its brand's incidence at every approval of the brand.
WITH totals AS (
    SELECT analog_brand_name, change_date, sum(incidence) AS total
    FROM (
        SELECT DISTINCT analog_brand_name, approval_date AS change_date
        FROM launch_entries
        WHERE in_window
    )
    JOIN launch_entries USING (analog_brand_name)
    WHERE approval_date <= change_date
    GROUP BY ALL
)
SELECT analog_brand_name, indication, line_of_therapy_approved, patient_segment, change_date,
       incidence / nullif(total, 0) AS epi_proportion
FROM launch_entries JOIN totals USING (analog_brand_name)
WHERE in_window AND approval_date <= change_date
