-- uses: typed_raw
WITH filled AS (
    FROM (SELECT count(COLUMNS(* EXCLUDE (obs_id, batch_id))) FROM raw_observations)
    UNPIVOT (non_null FOR column_name IN (*))),
texts AS (
    SELECT column_name, count(*) AS n_distinct,
           first(text ORDER BY n DESC, first_seen) AS top, max(n) AS freq
    FROM (SELECT column_name, text, count(*) AS n, min(obs_id) AS first_seen
          FROM raw_observations UNPIVOT (text FOR column_name IN (ciudad, descripcion_clima))
          GROUP BY column_name, text)
    GROUP BY column_name),
numbers AS (
    SELECT column_name, count(*) AS n, favg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
           quantile_cont(x, [0.25, 0.5, 0.75]) AS q, max(x) AS maximum
    FROM (SELECT * EXCLUDE (obs_id, batch_id, ciudad, descripcion_clima, defect)
                   REPLACE (epoch(fecha_hora_consulta_utc) AS fecha_hora_consulta_utc)
          FROM typed_raw) UNPIVOT (x FOR column_name IN (*))
    GROUP BY column_name)
SELECT column_name, non_null,
       CASE WHEN is_text THEN coalesce(n_distinct, 0) END AS n_distinct, top, freq,
       CASE WHEN NOT is_text THEN coalesce(n, 0) END AS n_numeric, mean,
       CASE WHEN column_name <> 'fecha_hora_consulta_utc' THEN std END AS std,
       minimum, q[1] AS q25, q[2] AS q50, q[3] AS q75, maximum
FROM (SELECT *, column_name IN ('ciudad', 'descripcion_clima') AS is_text FROM filled)
LEFT JOIN texts USING (column_name) LEFT JOIN numbers USING (column_name)
