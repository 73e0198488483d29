-- uses: responses
SELECT request_id, attempts, backoff_s, http_status, body, outcome FROM responses WHERE is_last
