-- The approvals of the tumors under study, each with its set of products.
SELECT s.tumor_group AS tumor, a.* EXCLUDE (tumor_group),
       list_sort(list_distinct(
           [lower(analog_brand_name), lower(drug2), lower(drug3), lower(drug4), lower(drug5)]
       )) AS products
FROM analogs a JOIN tumor_scope s ON s.tumor_group = lower(a.tumor_group)
WHERE len(products) > 0
