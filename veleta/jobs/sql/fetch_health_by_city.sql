-- uses: responses, payloads
SELECT city_id, city_query, count(request_id) AS n_requests,
       count(*) FILTER (outcome = 'ok') AS n_ok,
       count(*) FILTER (outcome = 'not_found') AS n_not_found,
       count(*) FILTER (outcome = 'retries_exhausted') AS n_exhausted,
       count(*) FILTER (outcome = 'ok' AND is_observation) AS n_observations,
       coalesce(sum(attempts), 0)::BIGINT AS total_attempts,
       coalesce(sum(backoff_s), 0)::BIGINT AS total_backoff_s
FROM cities
LEFT JOIN (SELECT * FROM responses WHERE is_last) USING (city_id)
LEFT JOIN payloads USING (body)
GROUP BY city_id, city_query
