-- Every raw row with its measures as numbers, and why cleaning drops it, repeats aside.
WITH numbers AS (
    SELECT obs_id,
           CASE WHEN regexp_full_match(COLUMNS(* EXCLUDE obs_id), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(COLUMNS(* EXCLUDE obs_id) AS DOUBLE))
                THEN TRY_CAST(COLUMNS(* EXCLUDE obs_id) AS DOUBLE) END
    FROM (SELECT * EXCLUDE (batch_id, ciudad, descripcion_clima, fecha_hora_consulta_utc)
          FROM raw_observations))
SELECT obs_id, batch_id, ciudad, n.temperatura, n.sensacion_termica, n.temp_min, n.temp_max,
       n.humedad, n.presion, descripcion_clima, n.viento_velocidad, n.nubes_porcentaje,
       fecha_hora_consulta_utc,
       CASE WHEN ciudad IS NULL OR r.temperatura IS NULL OR descripcion_clima IS NULL THEN 'incomplete'
            WHEN n.temperatura IS NULL THEN 'non_numeric' END AS defect
FROM raw_observations r JOIN numbers n USING (obs_id)
