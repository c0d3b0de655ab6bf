-- The approval dates of the market model.
WITH entries AS (
    SELECT *, [indication, line_of_therapy_approved, patient_segment] AS market,
           min(approval_date) OVER (
               PARTITION BY indication, line_of_therapy_approved, patient_segment
           ) AS opened
    FROM launch_entries
    WHERE in_window
)
SELECT approval_date, row_number() OVER (ORDER BY approval_date)::INT AS date_no,
       count(*) AS entries, count(DISTINCT analog_brand_name) AS brands,
       count(DISTINCT market) AS markets,
       count(DISTINCT market) FILTER (opened = approval_date) AS new_markets,
       sum(count(*)) OVER (ORDER BY approval_date)::BIGINT AS entries_so_far
FROM entries
GROUP BY approval_date
