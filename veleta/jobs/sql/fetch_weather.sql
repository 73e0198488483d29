-- uses: responses
SELECT request_id, http_status, body, replace(outcome, 'retries_exhausted', 'retryable') AS outcome
FROM responses WHERE attempts = 1
