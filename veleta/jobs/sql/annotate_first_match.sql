SELECT obs_id, ciudad,
       CASE WHEN chosen THEN 'Condiciones monitoreadas' ELSE old_note END AS nota_especial,
       chosen AND old_note IS DISTINCT FROM 'Condiciones monitoreadas' AS modified
FROM (SELECT obs_id, ciudad, nota_especial AS old_note,
             ciudad = 'Bogota'
             AND row_number() OVER (PARTITION BY ciudad ORDER BY batch_id, obs_id) = 1 AS chosen
      FROM weather_snapshot)
