SELECT * EXCLUDE batch_id
FROM monitor_log WHERE ciudad IS NOT NULL AND fecha_hora_consulta_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ciudad ORDER BY fecha_hora_consulta_utc DESC, batch_id DESC, obs_id DESC) = 1
