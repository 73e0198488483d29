-- uses: snapshot
SELECT obs_id, ciudad, humedad FROM snapshot WHERE humedad > 75
