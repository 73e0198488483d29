-- uses: usable
SELECT obs_id, r.ciudad, r.temperatura, coalesce(defect, 'duplicate') AS reason,
       first_id AS kept_obs_id
FROM raw_observations r JOIN typed_raw USING (obs_id) LEFT JOIN usable USING (obs_id)
WHERE obs_id IS DISTINCT FROM first_id
