-- The temperature bands; each includes its lower limit.
SELECT * FROM (VALUES
    (1, 'Frío Extremo', '-inf'::DOUBLE, 10::DOUBLE),
    (2, 'Frío', 10, 18),
    (3, 'Templado', 18, 25),
    (4, 'Cálido', 25, 30),
    (5, 'Calor Extremo', 30, 'inf'::DOUBLE)) AS t(band_order, categoria_temperatura, from_c, below_c)
