-- uses: cleaned, snapshot
SELECT * EXCLUDE held,
       CASE WHEN held THEN 'kept'
            WHEN bool_or(held) OVER (PARTITION BY ciudad) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (SELECT * EXCLUDE nota_especial, true AS held FROM snapshot
      UNION ALL
      SELECT * EXCLUDE (dia_semana, categoria_temperatura), false FROM cleaned)
QUALIFY row_number() OVER (
    PARTITION BY ciudad ORDER BY fecha_hora_consulta_utc DESC NULLS LAST, held DESC, obs_id DESC) = 1
