WITH RECURSIVE passes AS (
    SELECT ciudad, count(*) AS n_rows, 0 AS rounds, list(temperatura) AS kept
    FROM weather_history GROUP BY ciudad
    UNION ALL
    SELECT ciudad, n_rows, rounds + 1,
           [x FOR x IN kept IF greatest(q25 - x, x - q75) <= 1.5 * (q75 - q25) + 1e-9] AS inside
    FROM (SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q25,
                 list_aggregate(kept, 'quantile_cont', 0.75) AS q75
          FROM passes)
    WHERE len(inside) < len(kept))
SELECT ciudad, n_rows, len(kept) AS n_kept, rounds, list_avg(kept) AS temperatura_media,
       list_min(kept) AS temperatura_minima, list_max(kept) AS temperatura_maxima
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY ciudad)
