-- Sets of products that enough patients get within one run.
WITH RECURSIVE baskets AS (
    SELECT DISTINCT tumor, hvid, products AS basket,
           count(DISTINCT hvid) OVER (PARTITION BY tumor) AS treated
    FROM product_runs
    WHERE long_enough
), supported AS (
    SELECT tumor, hvid, basket, treated, []::VARCHAR[] AS products, treated AS patients FROM baskets
    UNION ALL
    SELECT tumor, hvid, basket, treated, list_append(products, added) AS grown,
           count(DISTINCT hvid) OVER (PARTITION BY tumor, products, added) AS supporters
    FROM (SELECT *, unnest(basket) AS added FROM supported)
    WHERE len(products) = 0 OR added > products[-1]
    QUALIFY supporters >= 2 AND 100 * supporters >= treated
)
SELECT DISTINCT tumor, array_to_string(products, '-') AS combination,
       len(products)::INT AS drug_count, patients, patients / treated AS support,
       EXISTS (FROM approvals a WHERE a.tumor = s.tumor AND a.products = s.products) AS approved
FROM supported s
WHERE len(products) >= 2
