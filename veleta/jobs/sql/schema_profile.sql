-- uses: snapshot, history
WITH counted AS (
    SELECT 'raw_observations' AS table_name, to_json(t) AS counts
    FROM (SELECT count(COLUMNS(*)) FROM raw_observations) t
    UNION ALL SELECT 'weather_snapshot', to_json(t) FROM (SELECT count(COLUMNS(*)) FROM snapshot) t
    UNION ALL SELECT 'weather_history', to_json(t) FROM (SELECT count(COLUMNS(*)) FROM history) t
    UNION ALL SELECT 'monitor_log', to_json(t) FROM (SELECT count(COLUMNS(*)) FROM monitor_log) t),
listed AS (
    SELECT *, unnest(json_keys(counts)[3:]) AS column_name,
           generate_subscripts(json_keys(counts)[3:], 1)::INT AS pos
    FROM counted)
SELECT table_name, pos, column_name,
       CASE WHEN regexp_matches(column_name, '^(fecha|timestamp)') THEN 'timestamp_ntz'
            WHEN table_name = 'raw_observations'
              OR column_name IN ('ciudad', 'descripcion_clima', 'nota_especial') THEN 'string'
            ELSE 'double' END AS data_type,
       (counts ->> column_name)::BIGINT AS non_null, (counts ->> 'obs_id')::BIGINT AS total_rows
FROM listed
