-- The different days that supply covers in each patient's first year on a product.
WITH first_year AS (
    SELECT *, min(date_service) OVER (PARTITION BY hvid, product) AS first_date
    FROM product_claims
    QUALIFY date_service < first_date + 365
), covered AS (
    SELECT *, date_service + unnest(range(days_supply + 1))::INT AS day FROM first_year
)
SELECT tumor, hvid, product, first_date, count(DISTINCT date_service)::INT AS service_days,
       (count(DISTINCT day) FILTER (day < least(date_service + days_supply, first_date + 365)))::INT
           AS covered_days,
       covered_days / 365 AS proportion_covered
FROM covered
GROUP BY tumor, hvid, product, first_date
