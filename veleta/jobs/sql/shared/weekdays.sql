SELECT unnest(range(1, 8)) AS day_number,
       unnest(['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo']) AS dia_semana
