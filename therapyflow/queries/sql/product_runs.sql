-- Consecutive days with one set of products.
WITH islands AS (
    SELECT *, svc_date - row_number() OVER (
        PARTITION BY hvid, products ORDER BY svc_date
    )::INT AS island
    FROM daily_products
)
SELECT tumor, hvid, products, min(svc_date) AS regimen_start, count(*)::INT AS regimen_days,
       coalesce(count(*) >= min_reg_len, false) AS long_enough
FROM islands JOIN tumor_scope ON tumor_group = tumor
GROUP BY tumor, hvid, products, island, min_reg_len
