WITH readings AS (
    SELECT *, (fecha_hora_consulta_utc - INTERVAL 5 HOUR)::DATE AS local_date
    FROM weather_history WHERE fecha_hora_consulta_utc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ciudad, fecha_hora_consulta_utc, temperatura ORDER BY batch_id, obs_id) = 1)
SELECT local_date,
       row_number() OVER (PARTITION BY local_date ORDER BY temperatura DESC, batch_id, obs_id)::INT AS pos,
       obs_id, ciudad, temperatura
FROM readings QUALIFY pos <= 5
