-- uses: snapshot, history
SELECT 'weather_snapshot' AS table_name,
       count(*) - count(DISTINCT row(*COLUMNS(* EXCLUDE (obs_id, batch_id, nota_especial))))
           AS n_duplicates
FROM snapshot
UNION ALL
SELECT 'weather_history',
       count(*) - count(DISTINCT row(
           *COLUMNS(* EXCLUDE (obs_id, batch_id, nota_especial, timestamp_insercion))))
FROM history
