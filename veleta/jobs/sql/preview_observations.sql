-- uses: cleaned
SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY obs_id)::INT AS pos,
       * EXCLUDE (stage, batch_id)
FROM (SELECT 'raw' AS stage, * EXCLUDE defect FROM typed_raw
      UNION ALL
      SELECT 'cleaned', * EXCLUDE (dia_semana, categoria_temperatura) FROM cleaned)
QUALIFY pos <= 5
