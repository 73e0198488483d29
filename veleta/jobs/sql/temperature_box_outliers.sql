-- uses: bands
WITH fenced AS (
    SELECT obs_id, ciudad, temperatura, categoria_temperatura,
           quantile_cont(temperatura, 0.25) OVER band AS q25,
           quantile_cont(temperatura, 0.75) OVER band AS q75,
           q25 - 1.5 * (q75 - q25) AS fence_low, q75 + 1.5 * (q75 - q25) AS fence_high
    FROM weather_history JOIN bands ON temperatura >= from_c AND temperatura < below_c
    WINDOW band AS (PARTITION BY categoria_temperatura))
SELECT obs_id, ciudad, temperatura, categoria_temperatura,
       CASE WHEN temperatura < fence_low THEN 'low' ELSE 'high' END AS side, fence_low, fence_high
FROM fenced WHERE greatest(fence_low - temperatura, temperatura - fence_high) > 1e-9
