-- Jackknife errors of the shares of days, leaving out every patient of a brand for every row.
WITH days AS (
    SELECT b.brand AS analog,
           year(regimen_start) || ' Q' || quarter(regimen_start) AS calendar_quarter,
           [tumor, regimen, lot_tag] AS use, hvid, sum(regimen_days) AS days
    FROM labelled_regimens r
    JOIN tumor_brands b
        ON b.tumor_group = r.tumor AND list_contains(string_split(regimen, '-'), b.brand)
    GROUP BY ALL
), people AS (
    SELECT analog, calendar_quarter, hvid, sum(days) AS own_days FROM days GROUP BY ALL
), uses AS (
    SELECT analog, calendar_quarter, use, sum(days) AS row_days,
           sum(sum(days)) OVER (PARTITION BY analog, calendar_quarter) AS all_days
    FROM days
    GROUP BY analog, calendar_quarter, use
), left_out AS (
    SELECT analog, calendar_quarter, use, count(days) AS patients, count(*) AS brand_patients,
           any_value(row_days / all_days) AS day_share, max(days / row_days) AS top_patient_share,
           sqrt((count(*) - 1)
                * var_pop((row_days - coalesce(days, 0)) / nullif(all_days - own_days, 0))) AS error
    FROM uses
    JOIN people USING (analog, calendar_quarter)
    LEFT JOIN days USING (analog, calendar_quarter, use, hvid)
    GROUP BY analog, calendar_quarter, use
)
SELECT analog, calendar_quarter, tumor, regimen, lot_tag, sales, patients, brand_patients,
       day_share, if(error < 1e-6, 0, error) AS share_error,
       share_error * abs(tot_sales) AS sales_error, top_patient_share
FROM share_of_days_sales JOIN left_out USING (analog, calendar_quarter)
WHERE use IS NOT DISTINCT FROM [tumor, regimen, lot_tag]
