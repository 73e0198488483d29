-- uses: planned_sessions
SELECT session_id, tick::INT AS tick, city_query, started_at + to_seconds(tick * interval_s) AS due_at
FROM (SELECT *, unnest(range(n_due)) AS tick FROM planned_sessions)
LEFT JOIN cities USING (city_id)
