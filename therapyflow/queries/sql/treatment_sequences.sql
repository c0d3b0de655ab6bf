-- Paths through the lines of therapy.
WITH paths AS (
    SELECT tumor, string_agg(first_regimen, ' > ' ORDER BY lot) AS path, count(*)::INT AS line_count
    FROM patient_lines
    GROUP BY tumor, hvid
)
SELECT tumor, path, line_count, count(*) AS patients,
       count(*) / sum(count(*)) OVER (PARTITION BY tumor) AS patient_share,
       rank() OVER (PARTITION BY tumor ORDER BY count(*) DESC)::INT AS path_rank
FROM paths
GROUP BY tumor, path, line_count
