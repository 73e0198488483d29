-- uses: planned_sessions
WITH polls AS (
    SELECT DISTINCT session_id, tick, coalesce(http_status BETWEEN 200 AND 299, false) AS answered
    FROM monitor_polls)
SELECT session_id, n_due, count(*) FILTER (due AND answered) AS n_answered,
       count(*) FILTER (due AND NOT answered) AS n_failed,
       n_due - count(*) FILTER (due) AS n_missed, count(*) FILTER (NOT due) AS n_surplus
FROM (SELECT *, tick >= 0 AND tick < n_due AS due
      FROM planned_sessions LEFT JOIN polls USING (session_id))
GROUP BY session_id, n_due
