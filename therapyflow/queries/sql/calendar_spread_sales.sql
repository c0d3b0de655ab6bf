-- National sales divided by the days that fall in each quarter.
WITH quarters AS (
    SELECT b.brand AS analog, year(day) || ' Q' || quarter(day) AS calendar_quarter, tumor, regimen,
           lot_tag, count(*) AS treatment_days
    FROM treated_days d
    JOIN tumor_brands b
        ON b.tumor_group = d.tumor AND list_contains(string_split(regimen, '-'), b.brand)
    GROUP BY ALL
)
SELECT quarters.*,
       treatment_days / sum(treatment_days) OVER (PARTITION BY analog, calendar_quarter) AS prop,
       coalesce(prop * tot_sales, 0) AS sales
FROM quarters LEFT JOIN brand_sales USING (analog, calendar_quarter)
