-- uses: history
SELECT *, by_day OR NOT bool_or(by_day) OVER () AS in_daytime
FROM (SELECT *, fecha_hora_consulta_utc - INTERVAL 5 HOUR AS local_time,
             coalesce(hour(local_time) BETWEEN 8 AND 18, false) AS by_day
      FROM history)
