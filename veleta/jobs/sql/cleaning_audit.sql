-- uses: usable
SELECT count(*) AS rows_in,
       count(*) FILTER (defect = 'incomplete') AS incomplete,
       count(*) FILTER (defect = 'non_numeric') AS non_numeric,
       count(*) FILTER (obs_id > first_id) AS duplicate,
       count(*) FILTER (obs_id = first_id) AS rows_out
FROM typed_raw LEFT JOIN usable USING (obs_id)
