-- uses: poll_readings, planned_sessions
SELECT poll_readings.*
FROM poll_readings JOIN planned_sessions USING (session_id)
WHERE tick >= 0 AND tick < n_due
