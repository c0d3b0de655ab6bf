-- The set of products of each patient and day, by listing every day of every episode.
SELECT tumor, hvid, episode_start + day_no::INT AS svc_date,
       list_sort(list(DISTINCT product)) AS products
FROM (SELECT *, unnest(range(episode_end - episode_start + 2)) AS day_no FROM drug_episodes)
GROUP BY ALL
