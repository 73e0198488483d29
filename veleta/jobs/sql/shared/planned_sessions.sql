SELECT session_id, city_id, started_at,
       coalesce(duracion_minutos, 30)::BIGINT * 60 AS length_s,
       coalesce(intervalo_segundos, 120)::BIGINT AS interval_s,
       CASE WHEN length_s > 0 AND interval_s > 0 THEN length_s // interval_s ELSE 0 END AS n_due
FROM monitor_sessions
