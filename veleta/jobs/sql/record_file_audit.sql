-- uses: checked_lines
SELECT file_name, file_format, count(*) AS n_lines,
       count(*) FILTER (status = 'skipped') AS n_skipped,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'bad_time') AS n_bad_time,
       count(*) FILTER (status = 'loaded') AS n_loaded
FROM checked_lines GROUP BY file_name, file_format
