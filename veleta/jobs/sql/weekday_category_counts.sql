-- uses: bands, weekdays
SELECT dia_semana, categoria_temperatura, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY dia_semana) AS share
FROM weather_history
JOIN bands ON temperatura >= from_c AND temperatura < below_c
JOIN weekdays ON day_number = isodow(fecha_hora_consulta_utc)
GROUP BY dia_semana, categoria_temperatura
