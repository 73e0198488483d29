-- uses: history
SELECT row_number() OVER (ORDER BY batch_id, obs_id)::INT AS pos,
       ciudad, viento_velocidad, presion, timestamp_insercion
FROM history QUALIFY pos <= 3
