-- The size of each tumor's cohort in each version.
SELECT version_key, tumor_group, pt_batch_id, count(*) AS row_count,
       count(DISTINCT hvid) AS patients, count(DISTINCT hvid) FILTER (source = 'RX') AS by_rx,
       count(DISTINCT hvid) FILTER (source = 'MX') AS by_mx,
       count(DISTINCT hvid) FILTER (source = 'PX') AS by_px,
       version_key = (SELECT max(version_key) FROM cohort_versions) AS is_latest
FROM cohort_versions
GROUP BY version_key, tumor_group, pt_batch_id
