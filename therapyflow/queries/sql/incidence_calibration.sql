-- Sales scaled in turn to the biomarkers' targets and to the brands' totals, round by round.
WITH RECURSIVE markets AS (
    SELECT lower(tumor_group) AS tumor, lower(indication) AS biomarker,
           lower(line_of_therapy_approved), lower(patient_segment), max(incidence) AS cases
    FROM incidence
    WHERE isfinite(incidence) AND incidence > 0
    GROUP BY ALL
), cells AS (
    SELECT tumor, calendar_quarter, analog, biomarker, weight, sum(sales) AS start_sales
    FROM multi_indication_split
    JOIN (SELECT tumor, biomarker, sum(cases) AS weight FROM markets GROUP BY ALL)
        USING (tumor, biomarker)
    GROUP BY ALL
    HAVING start_sales > 0.01
), targets AS (
    SELECT tumor, calendar_quarter, biomarker,
           sum(sum(start_sales)) OVER whole * weight / sum(weight) OVER whole AS target_sales
    FROM cells
    GROUP BY tumor, calendar_quarter, biomarker, weight
    WINDOW whole AS (PARTITION BY tumor, calendar_quarter)
), rounds AS (
    SELECT tumor, calendar_quarter, analog, biomarker, start_sales, target_sales,
           start_sales AS fitted, false AS balanced, 0 AS done
    FROM cells JOIN targets USING (tumor, calendar_quarter, biomarker)
    UNION ALL
    SELECT tumor, calendar_quarter, analog, biomarker, start_sales, target_sales, by_brand,
           bool_and(abs(reached - target_sales) <= 1e-6 * target_sales)
               OVER (PARTITION BY tumor, calendar_quarter),
           done + 1
    FROM (
        SELECT *, sum(by_brand) OVER (PARTITION BY tumor, calendar_quarter, biomarker) AS reached
        FROM (
            SELECT *, by_marker * sum(start_sales) OVER brand / sum(by_marker) OVER brand
                          AS by_brand
            FROM (
                SELECT *, fitted * target_sales / sum(fitted) OVER marker AS by_marker
                FROM rounds
                WHERE NOT balanced AND done < 200
                WINDOW marker AS (PARTITION BY tumor, calendar_quarter, biomarker)
            )
            WINDOW brand AS (PARTITION BY tumor, calendar_quarter, analog)
        )
    )
)
SELECT tumor, calendar_quarter, analog, biomarker, start_sales, target_sales,
       if(fitted < 1e-6, 0, fitted) AS fitted_sales, balanced
FROM rounds
WHERE balanced OR done = 200
