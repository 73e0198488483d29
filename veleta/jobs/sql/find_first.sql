-- uses: snapshot
SELECT * FROM snapshot WHERE ciudad = 'Bogota' ORDER BY batch_id, obs_id LIMIT 1
