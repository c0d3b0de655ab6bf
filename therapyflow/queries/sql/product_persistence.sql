-- Starters still on their first episode after each 30 days.
WITH firsts AS (
    SELECT tumor, product, hvid, arg_min(episode_days, episode_start) AS days
    FROM merged_drug_episodes
    GROUP BY ALL
), periods AS (
    SELECT *, unnest(range(0, days, 30)) // 30 AS period
    FROM (SELECT *, count(*) OVER (PARTITION BY tumor, product) AS starters FROM firsts)
)
SELECT tumor, product, period::INT AS period_no, starters, count(*) AS persistent,
       count(*) / starters AS persistence
FROM periods
GROUP BY tumor, product, period, starters
