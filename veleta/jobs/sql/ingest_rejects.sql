-- uses: responses, payloads
SELECT request_id, city_query, attempts,
       CASE WHEN outcome <> 'ok' THEN outcome
            WHEN is_observation IS NULL THEN 'invalid_json'
            WHEN NOT is_observation THEN 'missing_key' END AS reason
FROM responses LEFT JOIN payloads USING (body) LEFT JOIN cities USING (city_id)
WHERE is_last AND reason IS NOT NULL
