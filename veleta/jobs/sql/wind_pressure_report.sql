-- uses: cleaned
SELECT ciudad, printf('%.0f', COLUMNS('.*_promedio') * 100)::DOUBLE / 100,
       appended + (SELECT count(*) FROM weather_history h WHERE h.ciudad = c.ciudad) AS history_rows
FROM (SELECT ciudad, count(*) AS appended,
             sum(round(viento_velocidad * 1e6)) / (count(viento_velocidad) * 1e6)
                 AS velocidad_viento_promedio,
             sum(round(presion * 1e6)) / (count(presion) * 1e6) AS presion_promedio
      FROM cleaned GROUP BY ciudad) c
