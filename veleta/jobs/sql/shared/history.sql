-- The history with NaN read as null.
SELECT * REPLACE (
    CASE WHEN isfinite(sensacion_termica) THEN sensacion_termica END AS sensacion_termica,
    CASE WHEN isfinite(temp_min) THEN temp_min END AS temp_min,
    CASE WHEN isfinite(temp_max) THEN temp_max END AS temp_max,
    CASE WHEN isfinite(humedad) THEN humedad END AS humedad,
    CASE WHEN isfinite(presion) THEN presion END AS presion,
    CASE WHEN isfinite(viento_velocidad) THEN viento_velocidad END AS viento_velocidad,
    CASE WHEN isfinite(nubes_porcentaje) THEN nubes_porcentaje END AS nubes_porcentaje)
FROM weather_history
