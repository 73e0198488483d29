-- uses: usable
WITH runs AS (
    SELECT r.batch_id, count(*) AS rows_in, count(*) FILTER (obs_id = first_id_in_batch) AS rows_clean
    FROM raw_observations r LEFT JOIN usable USING (obs_id) GROUP BY r.batch_id),
chained AS (
    SELECT *, coalesce(lag(nullif(rows_clean, 0) IGNORE NULLS) OVER (ORDER BY batch_id),
                       (SELECT count(*) FROM weather_snapshot)) AS found
    FROM runs)
SELECT batch_id, rows_in, rows_clean,
       CASE WHEN rows_clean > 0 THEN found ELSE 0 END AS snapshot_deleted,
       CASE WHEN rows_clean > 0 THEN rows_clean ELSE found END AS snapshot_rows,
       (sum(rows_clean) OVER (ORDER BY batch_id) + (SELECT count(*) FROM weather_history))::BIGINT
           AS history_rows
FROM chained
