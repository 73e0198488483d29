-- uses: responses, payloads
SELECT request_id AS obs_id, batch_id, city_query, payloads.* EXCLUDE (body, is_reading, is_observation)
FROM responses JOIN payloads USING (body) LEFT JOIN cities USING (city_id)
WHERE is_last AND outcome = 'ok' AND is_observation
