-- uses: poll_readings
SELECT * FROM poll_readings
