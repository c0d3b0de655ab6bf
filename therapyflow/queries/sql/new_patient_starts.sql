-- Monthly patient flow, by testing every episode of a product against each of its months.
WITH episodes AS (
    SELECT *, episode_start = min(episode_start) OVER (PARTITION BY hvid, product) AS is_first,
           date_trunc('month', episode_start) AS start_month,
           date_trunc('month', episode_end) AS end_month
    FROM merged_drug_episodes
), months AS (
    SELECT tumor, product,
           unnest(generate_series(earliest, latest, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (
        SELECT tumor, product, min(start_month) AS earliest, max(end_month) AS latest
        FROM episodes
        GROUP BY ALL
    )
)
SELECT tumor, product, month_start,
       count(*) FILTER (start_month = month_start AND is_first) AS new_starts,
       count(*) FILTER (start_month = month_start AND NOT is_first) AS restarts,
       count(*) FILTER (end_month = month_start) AS stops,
       count(*) FILTER (start_month <= month_start AND end_month > month_start) AS active_at_end
FROM months JOIN episodes USING (tumor, product)
GROUP BY tumor, product, month_start
