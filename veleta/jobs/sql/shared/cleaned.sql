-- uses: usable, bands, weekdays
SELECT usable.* EXCLUDE (first_id, first_id_in_batch), dia_semana, categoria_temperatura
FROM usable
JOIN bands ON temperatura >= from_c AND temperatura < below_c
LEFT JOIN weekdays ON day_number = isodow(fecha_hora_consulta_utc)
WHERE obs_id = first_id
