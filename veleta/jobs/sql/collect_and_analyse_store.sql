-- uses: fresh, history, extremes
WITH stored AS (
    SELECT *, false AS is_new FROM history UNION ALL BY NAME SELECT *, true AS is_new FROM fresh),
readings AS (
    UNPIVOT stored ON temperatura, humedad, presion, viento_velocidad INTO NAME measure VALUE x)
SELECT ciudad, extreme, batch_id, obs_id, x AS measure_value, fecha_hora_consulta_utc,
       min(x * sign) FILTER (NOT is_new) OVER (PARTITION BY ciudad, extreme) * sign AS previous_value
FROM readings JOIN extremes USING (measure)
QUALIFY row_number() OVER (
    PARTITION BY ciudad, extreme ORDER BY x * sign, batch_id, obs_id, is_new) = 1
