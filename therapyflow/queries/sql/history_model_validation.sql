-- Each brand's last modelled split of sales against the one observed in each year.
WITH labelled AS (
    FROM final_sales WHERE sales > 0 AND lot_tag IS NOT NULL AND biomarker <> 'multi'
), modelled AS (
    SELECT analog, biomarker, lot_tag,
           sum(sales) / sum(sum(sales)) OVER (PARTITION BY analog) AS model_part
    FROM (FROM labelled WHERE origin = 'history'
          QUALIFY calendar_quarter = max(calendar_quarter) OVER (PARTITION BY analog))
    GROUP BY analog, biomarker, lot_tag
), observed AS (
    SELECT analog, year, biomarker, lot_tag,
           sum(sales) / sum(sum(sales)) OVER (PARTITION BY analog, year) AS claims_part
    FROM labelled SEMI JOIN modelled USING (analog)
    WHERE origin = 'claims'
    GROUP BY analog, year, biomarker, lot_tag
)
SELECT analog, year, biomarker, lot_tag, coalesce(model_part, 0) AS model_share,
       coalesce(claims_part, 0) AS claims_share,
       sum(least(model_share, claims_share)) OVER (PARTITION BY analog, year) AS agreement
FROM (FROM modelled JOIN (SELECT DISTINCT analog, year FROM observed) USING (analog))
FULL JOIN observed USING (analog, year, biomarker, lot_tag)
