-- The bodies that are strict JSON; DuckDB alone would let trailing commas and NaN pass.
SELECT body, TRY_CAST(body AS JSON) AS payload
FROM (SELECT body FROM api_replies UNION SELECT body FROM monitor_polls)
WHERE json_valid(body)
  AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
