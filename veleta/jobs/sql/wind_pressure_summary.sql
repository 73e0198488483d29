-- uses: history
SELECT ciudad, printf('%.0f', COLUMNS(* EXCLUDE ciudad) * 100)::DOUBLE / 100
FROM (SELECT ciudad,
             sum(round(viento_velocidad * 1e6)) / (count(viento_velocidad) * 1e6)
                 AS velocidad_viento_promedio,
             sum(round(presion * 1e6)) / (count(presion) * 1e6) AS presion_promedio
      FROM history GROUP BY ciudad)
