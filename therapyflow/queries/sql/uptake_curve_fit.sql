-- The stretched curve closest to each brand's first sixteen quarters.
WITH errors AS (
    SELECT analog, count(*)::INT AS points, uptake_curve, time_to_peak,
           sqrt(avg((progress - peak_fraction) ** 2)) AS rmse
    FROM launch_aligned_sales
    JOIN stretched_curves ON month_offset = least(3 * (quarter_no + 1), 12 * time_to_peak)
    WHERE quarter_no <= 15
    GROUP BY ALL
    HAVING points >= 4
), tied AS (
    FROM errors QUALIFY rmse <= min(rmse) OVER (PARTITION BY analog) + 1e-9
)
FROM tied QUALIFY row_number() OVER (PARTITION BY analog ORDER BY time_to_peak, uptake_curve) = 1
