-- uses: hourly_profile
SELECT hora, temperatura_promedio, printf('%.1f°C', temperatura_promedio) AS label
FROM hourly_profile WHERE hora IS NOT NULL
