-- uses: bands
SELECT row_number() OVER (ORDER BY count(*) DESC, band_order)::INT AS pos,
       categoria_temperatura, count(*) AS n_rows
FROM weather_history JOIN bands ON temperatura >= from_c AND temperatura < below_c
GROUP BY band_order, categoria_temperatura
