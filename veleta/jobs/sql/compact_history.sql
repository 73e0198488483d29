-- uses: history
SELECT * EXCLUDE observation, count(*) OVER (PARTITION BY observation) AS n_copies
FROM (SELECT *, row(*COLUMNS(* EXCLUDE (obs_id, batch_id, nota_especial, timestamp_insercion)))
                    AS observation
      FROM history)
QUALIFY row_number() OVER (PARTITION BY observation ORDER BY batch_id, obs_id) = 1
