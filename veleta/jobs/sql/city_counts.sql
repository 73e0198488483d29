SELECT row_number() OVER (ORDER BY count(*) DESC, min([batch_id, obs_id])) AS pos,
       ciudad, count(*) AS n_rows
FROM weather_history GROUP BY ciudad
