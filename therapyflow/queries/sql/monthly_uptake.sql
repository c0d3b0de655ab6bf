-- Uptake, one month per step of the recursion.
WITH RECURSIVE axis AS (
    SELECT date_trunc('month', min(change_date)) AS base,
           len(list_filter(generate_series(min(change_date), max(change_date), INTERVAL 1 DAY),
                           lambda each: day(each) = 1)) AS final_month
    FROM share_change_log
), changes AS (
    SELECT *, coalesce(lead(month_tag) OVER (PARTITION BY entry ORDER BY change_no),
                       (SELECT final_month FROM axis)) AS last_month
    FROM (
        SELECT *, dense_rank() OVER (
            ORDER BY analog_brand_name, indication, line_of_therapy_approved, patient_segment
        ) AS entry
        FROM share_transitions
    )
), series (entry, change_no, m, share, share_before) AS (
    SELECT entry, change_no, month_tag, 0::DOUBLE, 0::DOUBLE FROM changes WHERE change_no = 1
    UNION ALL
    -- At its last month a change hands over its share of the month before; otherwise it moves on.
    SELECT s.entry, s.change_no + (m >= last_month)::INT, m + (m < last_month)::INT,
           CASE WHEN m >= last_month THEN share_before
                WHEN m = 0 THEN 0
                ELSE share + (100 * market_share - share) * coalesce(progress, 0) END,
           if(m >= last_month, 0, share)
    FROM series s
    JOIN changes c ON c.entry = s.entry AND c.change_no = s.change_no
    LEFT JOIN stretched_curves u
        ON u.uptake_curve = c.uptake_curve AND u.time_to_peak = c.time_to_peak
       AND u.month_offset = m + 1 - c.start_month
)
SELECT analog_brand_name, indication, line_of_therapy_approved, patient_segment, m AS month_number,
       ((SELECT base FROM axis) + to_months(m))::DATE AS month_start, share,
       share * epi_proportion AS weighted_share
FROM series JOIN changes USING (entry, change_no)
WHERE m > month_tag
