-- The usable raw rows, with the first of their copies overall and within their batch.
-- uses: typed_raw
SELECT * EXCLUDE (defect, observation),
       min(obs_id) OVER (PARTITION BY observation) AS first_id,
       min(obs_id) OVER (PARTITION BY observation, batch_id) AS first_id_in_batch
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (obs_id, batch_id))) AS observation
      FROM typed_raw WHERE defect IS NULL)
