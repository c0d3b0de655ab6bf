-- Long enough runs with the approved set found by trying every removal in turn, if there is one.
WITH supportive (position, name) AS (
    VALUES (0, 'dexamethasone'), (1, 'chemo'), (2, 'radiation therapy'), (3, 'ai')
), removals AS (
    SELECT list(name) AS names, [count(*)] || list(position ORDER BY position) AS turn
    FROM range(16) subsets (members) JOIN supportive ON (members >> position) & 1 = 1
    GROUP BY members
    UNION ALL
    SELECT [], [0]
), tries AS (
    SELECT tumor, hvid, regimen_start, turn,
           list_filter(products, lambda name: NOT list_contains(names, name)) AS products
    FROM product_runs JOIN removals ON list_has_all(products, names)
), winners AS (
    SELECT hvid, regimen_start, arg_min(products, turn) AS approved
    FROM tries SEMI JOIN approvals USING (tumor, products)
    GROUP BY ALL
)
SELECT * FROM product_runs LEFT JOIN winners USING (hvid, regimen_start) WHERE long_enough
