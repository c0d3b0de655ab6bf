-- Number and length of episodes per product and grace period.
SELECT tumor, product, grace_period, count(DISTINCT hvid) AS patients, count(*) AS episodes,
       sum(episode_days)::BIGINT AS covered_days, avg(episode_days) AS mean_episode_days
FROM episodes_by_grace_period
GROUP BY ALL
