-- Changes on the month axis.
WITH tagged AS (
    SELECT *, date_diff('month', min(change_date) OVER (), change_date)::INT AS month_tag
    FROM share_change_log
)
SELECT analog_brand_name, indication, line_of_therapy_approved, patient_segment, change_date,
       (row_number() OVER in_order)::INT AS change_no, month_tag,
       if(share_changed, month_tag, lag(month_tag) OVER in_order) AS start_month,
       start_month + 12 * time_to_peak AS peak_month,
       market_share, uptake_curve, time_to_peak, epi_proportion
FROM tagged
WINDOW in_order AS (
    PARTITION BY analog_brand_name, indication, line_of_therapy_approved, patient_segment
    ORDER BY change_date
)
