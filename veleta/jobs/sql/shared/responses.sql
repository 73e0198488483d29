-- Each request's last attempt. An attempt without a logged reply timed out.
WITH tried AS (
    SELECT request_id, batch_id, city_id, attempt, http_status, body,
           CASE WHEN received_at IS NULL THEN 'timeout' ELSE transport_error END AS failure,
           CASE WHEN failure IN ('connection', 'timeout') THEN 'retries_exhausted'
                WHEN failure IS NOT NULL THEN 'request_error'
                WHEN http_status IS NULL THEN 'unexpected_error'
                WHEN http_status = 429 OR http_status BETWEEN 500 AND 599 THEN 'retries_exhausted'
                WHEN http_status BETWEEN 200 AND 299 THEN 'ok'
                WHEN http_status = 401 THEN 'unauthorized'
                WHEN http_status = 404 THEN 'not_found'
                WHEN http_status BETWEEN 400 AND 499 THEN 'client_error'
                ELSE 'unexpected_http' END AS outcome
    FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM fetch_requests)
    LEFT JOIN (SELECT DISTINCT * FROM api_replies) USING (request_id, attempt))
SELECT * EXCLUDE (attempt, failure), attempt AS attempts, [0, 5, 15][attempt] AS backoff_s,
       attempt = min(attempt) FILTER (outcome <> 'retries_exhausted' OR attempt = 3)
                 OVER (PARTITION BY request_id) AS is_last
FROM tried
