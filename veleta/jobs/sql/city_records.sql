-- uses: measure_values, extremes
SELECT ciudad, extreme, obs_id, x AS measure_value, fecha_hora_consulta_utc
FROM measure_values JOIN extremes USING (measure) WHERE x IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ciudad, extreme ORDER BY x * sign, batch_id, obs_id) = 1
