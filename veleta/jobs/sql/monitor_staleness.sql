SELECT ciudad, count(*) AS n_rows, count(DISTINCT t) AS n_event_times,
       avg(lag_s) AS mean_lag_s, max(lag_s) AS max_lag_s, nullif(max(gap_s), 0) AS longest_gap_s
FROM (SELECT ciudad, epoch_us(fecha_hora_consulta_utc) AS t,
             (epoch_us(timestamp_ingestion) - t) / 1e6 AS lag_s,
             (t - lag(t) OVER (PARTITION BY ciudad ORDER BY t)) / 1e6 AS gap_s
      FROM monitor_log WHERE ciudad IS NOT NULL AND fecha_hora_consulta_utc IS NOT NULL)
GROUP BY ciudad
