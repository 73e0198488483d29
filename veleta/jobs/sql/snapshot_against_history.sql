WITH past AS (SELECT ciudad, temperatura AS x, count(*) AS n FROM weather_history GROUP BY ALL)
SELECT obs_id, ciudad, temperatura, coalesce(sum(n), 0)::BIGINT AS history_rows,
       sum(x * n) / sum(n) AS history_mean,
       coalesce(sum(n) FILTER (x < temperatura), 0)::BIGINT AS n_colder,
       CASE WHEN count(x) = 0 THEN 'no_history'
            WHEN temperatura > max(x) THEN 'new_high'
            WHEN temperatura < min(x) THEN 'new_low'
            ELSE 'within' END AS standing
FROM weather_snapshot LEFT JOIN past USING (ciudad)
GROUP BY obs_id, ciudad, temperatura
