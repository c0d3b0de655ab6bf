-- National sales divided by the modelled fractions.
SELECT q.* EXCLUDE (total_share, final_allocation), final_allocation * tot_sales AS sales_final
FROM quarter_allocation q
LEFT JOIN brand_sales b
    ON b.analog = lower(q.analog_brand_name)
   AND b.calendar_quarter = q.quarter[4:7] || ' ' || q.quarter[1:2]
