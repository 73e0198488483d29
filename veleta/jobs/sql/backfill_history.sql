-- uses: snapshot
SELECT *, TIMESTAMP '2024-04-01' AS timestamp_insercion FROM snapshot
