-- uses: measure_values, extremes
SELECT extreme, obs_id, h.ciudad, temperatura, humedad, h.fecha_hora_consulta_utc
FROM measure_values JOIN extremes USING (measure) JOIN history h USING (obs_id)
WHERE in_daytime AND x IS NOT NULL AND measure IN ('temperatura', 'humedad')
QUALIFY row_number() OVER (
    PARTITION BY extreme
    ORDER BY x * sign, h.fecha_hora_consulta_utc NULLS FIRST, h.batch_id, obs_id) = 1
