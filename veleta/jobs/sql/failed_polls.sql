-- uses: payloads, planned_sessions
SELECT DISTINCT session_id, tick, polled_at, http_status,
       CASE WHEN tick < 0 OR tick >= coalesce(n_due, 0) THEN 'not_due'
            WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN is_reading IS NULL THEN 'invalid_json'
            WHEN NOT is_reading THEN 'missing_key' END AS reason
FROM monitor_polls LEFT JOIN planned_sessions USING (session_id) LEFT JOIN payloads USING (body)
WHERE reason IS NOT NULL
