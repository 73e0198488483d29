-- uses: cleaned
SELECT * EXCLUDE (obs_id, batch_id) FROM cleaned
