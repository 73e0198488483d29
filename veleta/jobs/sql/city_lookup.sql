-- uses: snapshot
SELECT * FROM snapshot WHERE ciudad = 'Medellin'
