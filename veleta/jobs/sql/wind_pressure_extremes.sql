-- uses: history, extremes
SELECT extreme, obs_id, ciudad, x AS measure_value
FROM history UNPIVOT (x FOR measure IN (viento_velocidad, presion)) JOIN extremes USING (measure)
QUALIFY row_number() OVER (PARTITION BY extreme ORDER BY x * sign, batch_id, obs_id) = 1
