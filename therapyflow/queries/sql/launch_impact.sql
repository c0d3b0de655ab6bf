-- Each regimen's patient days in the years before and after a followed brand's approval.
WITH firsts AS (
    SELECT lower(analog_brand_name) AS analog, lower(tumor_group) AS tumor,
           line_of_therapy_approved AS lot_tag, min(approval_date) AS approval_date
    FROM launches
    GROUP BY ALL
), days AS (
    SELECT analog, tumor, lot_tag, approval_date, regimen,
           list_contains(string_split(regimen, '-'), analog) AS with_analog,
           count(*) FILTER (day < approval_date) AS days_before,
           count(*) FILTER (day >= approval_date) AS days_after
    FROM firsts JOIN treated_days USING (tumor, lot_tag)
    SEMI JOIN analogs ON analog = lower(analog_brand_name) AND tumor = lower(tumor_group)
    WHERE day - approval_date BETWEEN -365 AND 364
    GROUP BY ALL
)
SELECT *, days_before / nullif(sum(days_before) OVER launch, 0) AS share_before,
       days_after / nullif(sum(days_after) OVER launch, 0) AS share_after
FROM days
WINDOW launch AS (PARTITION BY analog, tumor, lot_tag)
