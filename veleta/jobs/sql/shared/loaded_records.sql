-- uses: checked_lines
WITH numbered AS (
    SELECT *, [CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE) END
               FOR field IN fields] AS numbers
    FROM checked_lines WHERE status = 'loaded')
SELECT file_format, TRY_CAST(fields[1] AS BIGINT) AS obs_id, fields[2] AS ciudad,
       numbers[3] AS temperatura, numbers[4] AS sensacion_termica, numbers[5] AS temp_min,
       numbers[6] AS temp_max, numbers[7] AS humedad, numbers[8] AS presion,
       fields[9] AS descripcion_clima, numbers[10] AS viento_velocidad,
       numbers[11] AS nubes_porcentaje, event_time AS fecha_hora_consulta_utc
FROM numbered
