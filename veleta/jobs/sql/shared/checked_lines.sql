-- Every record line with its twelve fields as text, its event time and its status.
WITH split AS (
    SELECT *, CASE
        WHEN file_format = 'csv'
         AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){12}')
        THEN [nullif(replace(regexp_replace(field, '(?s)^"(.*)"$', '\1'), '""', '"'), '')
              FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
        WHEN file_format = 'json' AND json_type(TRY_CAST(line_text AS JSON)) = 'OBJECT'
         AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '0', 'g'),
                                '(?i),\s*[\]}]|nan|inf')
        THEN json_extract_string(TRY_CAST(line_text AS JSON), [
            'obs_id', 'ciudad', 'temperatura', 'sensacion_termica', 'temp_min', 'temp_max', 'humedad',
            'presion', 'descripcion_clima', 'viento_velocidad', 'nubes_porcentaje',
            'fecha_hora_consulta_utc'])
        END AS fields
    FROM record_lines),
timed AS (
    SELECT *, regexp_extract(
               fields[12],
               '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
               || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
               ['wall_clock', 'sign', 'hours', 'minutes']) AS part,
           TRY_CAST(part['wall_clock'] AS TIMESTAMP)
               - to_hours(coalesce(TRY_CAST(part['sign'] || part['hours'] AS INT), 0))
               - to_minutes(coalesce(TRY_CAST(part['sign'] || part['minutes'] AS INT), 0)) AS event_time
    FROM split)
SELECT line_id, file_name, file_format, fields, event_time,
       CASE WHEN regexp_full_match(line_text, ' *')
              OR file_format = 'csv' AND split_part(line_text, ',', 1) IN ('obs_id', '"obs_id"')
            THEN 'skipped'
            WHEN fields IS NULL THEN 'malformed'
            WHEN fields[12] IS NOT NULL AND event_time IS NULL THEN 'bad_time'
            ELSE 'loaded' END AS status
FROM timed
