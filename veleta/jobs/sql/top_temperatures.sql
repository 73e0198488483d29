SELECT row_number() OVER (ORDER BY temperatura DESC, batch_id, obs_id)::INT AS pos,
       obs_id, ciudad, temperatura
FROM weather_snapshot QUALIFY pos <= 5
