-- Whole millionths add up exactly, and printf rounds the binary value half to even.
SELECT hour(fecha_hora_consulta_utc)::INT AS hora,
       printf('%.2f', sum(round(temperatura * 1e6)) / (count(temperatura) * 1e6))::DOUBLE
           AS temperatura_promedio,
       printf('%.2f', sum(round(humedad * 1e6)) / (count(humedad) * 1e6))::DOUBLE AS humedad_promedio,
       printf('%.2f', sum(round(viento_velocidad * 1e6)) / (count(viento_velocidad) * 1e6))::DOUBLE
           AS viento_promedio,
       count(*) AS conteo
FROM monitor_log GROUP BY hora
