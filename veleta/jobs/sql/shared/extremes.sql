-- A record is the least value of its measure times the sign.
SELECT * FROM (VALUES
    ('hottest', 'temperatura', -1), ('coldest', 'temperatura', 1),
    ('most_humid', 'humedad', -1), ('least_humid', 'humedad', 1),
    ('windiest', 'viento_velocidad', -1), ('highest_pressure', 'presion', -1)) AS t(extreme, measure, sign)
