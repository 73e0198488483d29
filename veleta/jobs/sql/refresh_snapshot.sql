-- uses: cleaned, snapshot
SELECT *, CASE WHEN ciudad = 'Bogota'
                AND row_number() OVER (PARTITION BY ciudad ORDER BY batch_id, obs_id) = 1
               THEN 'Condiciones monitoreadas' END AS nota_especial
FROM cleaned
UNION ALL BY NAME
SELECT * FROM snapshot WHERE NOT EXISTS (FROM cleaned)
