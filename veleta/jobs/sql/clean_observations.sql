-- uses: cleaned
SELECT * FROM cleaned
