-- uses: json_bodies
WITH texts AS (
    SELECT body, payload ->> '$.main.temp' AS temperatura,
           payload ->> '$.main.feels_like' AS sensacion_termica,
           payload ->> '$.main.temp_min' AS temp_min, payload ->> '$.main.temp_max' AS temp_max,
           payload ->> '$.main.humidity' AS humedad, payload ->> '$.main.pressure' AS presion,
           payload ->> '$.wind.speed' AS viento_velocidad, payload ->> '$.clouds.all' AS nubes_porcentaje
    FROM json_bodies),
numbers AS (
    SELECT body,
           CASE WHEN regexp_full_match(COLUMNS(* EXCLUDE body), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(COLUMNS(* EXCLUDE body) AS DOUBLE))
                THEN TRY_CAST(COLUMNS(* EXCLUDE body) AS DOUBLE) END
    FROM texts)
SELECT body, payload ->> '$.name' AS ciudad, temperatura, sensacion_termica, temp_min, temp_max,
       humedad, presion, payload ->> '$.weather[0].description' AS descripcion_clima,
       viento_velocidad, nubes_porcentaje,
       TIMESTAMP '1970-01-01' + to_seconds((payload ->> '$.dt')::BIGINT) AS fecha_hora_consulta_utc,
       list_bool_and(json_exists(payload, ['$.main.temp', '$.main.humidity', '$.main.pressure',
                                           '$.wind.speed', '$.weather[0].description', '$.dt'])) AS is_reading,
       is_reading AND list_bool_and(json_exists(payload, [
           '$.main.feels_like', '$.main.temp_min', '$.main.temp_max', '$.clouds.all'])) AS is_observation
FROM json_bodies JOIN numbers USING (body)
