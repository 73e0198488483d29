-- uses: cleaned, history
WITH held AS (
    SELECT observation, count(*) AS copies, first(obs_id ORDER BY batch_id, obs_id) AS stored_obs_id
    FROM (SELECT obs_id, batch_id,
                 row(*COLUMNS(* EXCLUDE (obs_id, batch_id, nota_especial, timestamp_insercion)))
                     AS observation
          FROM history)
    GROUP BY observation)
SELECT obs_id, ciudad, fecha_hora_consulta_utc,
       CASE WHEN copies IS NULL THEN 'inserted' ELSE 'already_stored' END AS outcome,
       coalesce(copies, 0) AS stored_copies, stored_obs_id
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (obs_id, batch_id, dia_semana, categoria_temperatura)))
                    AS observation
      FROM cleaned)
LEFT JOIN held USING (observation)
