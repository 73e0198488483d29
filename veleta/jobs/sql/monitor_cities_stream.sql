-- uses: due_readings
SELECT * FROM due_readings
