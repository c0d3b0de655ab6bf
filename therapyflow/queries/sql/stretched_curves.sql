-- Uptake curves interpolated to every month of one to four years.
WITH curves AS (
    SELECT uptake_curve, unnest([1, 2, 3, 4]) AS time_to_peak,
           list_filter([p00, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12, p13],
                       lambda point: isfinite(point)) AS points
    FROM uptake_curves
), placed AS (
    SELECT *, month_offset * (len(points) - 1) / (12 * time_to_peak) + 1 AS position,
           points[floor(position)::INT] AS below, points[ceil(position)::INT] AS above,
           below + (above - below) * (position - floor(position)) AS value
    FROM (SELECT *, unnest(range(12 * time_to_peak + 1))::INT AS month_offset FROM curves)
    WHERE len(points) > 1
)
SELECT uptake_curve, time_to_peak, month_offset,
       (value - min(value) OVER curve) / (max(value) OVER curve - min(value) OVER curve) AS progress
FROM placed
WINDOW curve AS (PARTITION BY uptake_curve, time_to_peak)
QUALIFY max(value) OVER curve > min(value) OVER curve
