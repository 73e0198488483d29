-- uses: cleaned
WITH checked AS (
    SELECT categoria_temperatura, temperatura,
           quantile_cont(temperatura, 0.25) OVER band AS q25,
           quantile_cont(temperatura, 0.5) OVER band AS q50,
           quantile_cont(temperatura, 0.75) OVER band AS q75,
           greatest(q25 - temperatura, temperatura - q75) > 1.5 * (q75 - q25) + 1e-9 AS outlier
    FROM cleaned WINDOW band AS (PARTITION BY categoria_temperatura))
SELECT categoria_temperatura, band_order, count(*) AS n_rows, q25, q50, q75,
       least(q25, min(temperatura) FILTER (NOT outlier)) AS whisker_low,
       greatest(q75, max(temperatura) FILTER (NOT outlier)) AS whisker_high,
       count(*) FILTER (outlier) AS n_outliers
FROM checked JOIN bands USING (categoria_temperatura)
GROUP BY categoria_temperatura, band_order, q25, q50, q75
