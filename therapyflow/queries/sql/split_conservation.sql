-- Rows and sales before and after the multi-indication split.
SELECT grouping(tumor) = 1 AS is_total, tumor,
       count(*) FILTER (NOT is_split) AS rows_before, count(*) FILTER (is_split) AS rows_after,
       count(*) FILTER (is_split AND biomarker = 'multi') AS unsplit_rows,
       coalesce(sum(sales) FILTER (NOT is_split), 0) AS sales_before,
       coalesce(sum(sales) FILTER (is_split), 0) AS sales_after,
       abs(sales_after - sales_before) <= 1e-9 * abs(sales_before) AS conserved
FROM (
    SELECT *, false AS is_split FROM attributed_sales
    UNION ALL
    SELECT *, true FROM multi_indication_split
)
GROUP BY ROLLUP (tumor)
