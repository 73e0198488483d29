-- uses: local_history
SELECT obs_id, ciudad, temperatura, humedad, in_daytime,
       printf('%.1f°C', temperatura) AS temperatura_label, printf('%.1f%%', humedad) AS humedad_label
FROM local_history WHERE humedad IS NOT NULL
