-- uses: hourly_profile
SELECT * FROM hourly_profile
