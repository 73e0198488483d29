WITH exact AS (SELECT temperatura::VARCHAR::DECIMAL(36, 20) AS x FROM weather_history),
bins AS (
    SELECT unnest(range(1, 6))::INT AS bin,
           min(x) - CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS low,
           CASE WHEN min(x) = max(x) THEN 1 ELSE max(x) - min(x) END AS span
    FROM exact HAVING count(*) > 0)
SELECT bin, (low * 5 + span * (bin - 1)) / 5 AS lower_edge, (low * 5 + span * bin) / 5 AS upper_edge,
       count(x) AS n_rows
FROM bins
LEFT JOIN exact ON (x - low) * 5 >= span * (bin - 1) AND ((x - low) * 5 < span * bin OR bin = 5)
GROUP BY ALL
