-- Patients whose evidence differs from that in the version before.
WITH evidence AS (
    SELECT version_key, hvid, tumor_group, string_agg(source, '+' ORDER BY source) AS sources
    FROM cohort_versions
    WHERE hvid IS NOT NULL
    GROUP BY ALL
)
SELECT version_key, hvid, tumor_group,
       CASE WHEN o.sources IS NULL THEN 'entered'
            WHEN n.sources IS NULL THEN 'left' ELSE 'changed' END AS change,
       o.sources AS old_sources, n.sources AS new_sources
FROM (SELECT * REPLACE (version_key + 1 AS version_key) FROM evidence) o
FULL JOIN evidence n USING (version_key, hvid, tumor_group)
WHERE o.sources IS DISTINCT FROM n.sources
  AND version_key BETWEEN 2 AND (SELECT max(version_key) FROM cohort_versions)
