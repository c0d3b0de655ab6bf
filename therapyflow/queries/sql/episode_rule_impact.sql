-- Different patient days on each product under both episode rules.
WITH days AS (
    SELECT DISTINCT tumor, product, hvid,
           episode_start + unnest(range(episode_end - episode_start + 1))::INT
    FROM drug_episodes
)
SELECT *, adjacent_days / merged_days AS day_ratio
FROM (SELECT tumor, product, count(*) AS adjacent_days FROM days GROUP BY ALL)
JOIN (
    SELECT tumor, product, sum(episode_days)::BIGINT AS merged_days
    FROM merged_drug_episodes
    GROUP BY ALL
) USING (tumor, product)
