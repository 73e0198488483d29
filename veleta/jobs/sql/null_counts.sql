WITH in_all AS (SELECT count(*) - count(COLUMNS(* EXCLUDE (obs_id, batch_id))) FROM raw_observations),
in_complete AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (obs_id, batch_id)))
    FROM raw_observations
    WHERE ciudad IS NOT NULL AND temperatura IS NOT NULL AND descripcion_clima IS NOT NULL)
SELECT column_name, nulls_before, nulls_after
FROM (FROM in_all UNPIVOT (nulls_before FOR column_name IN (*)))
JOIN (FROM in_complete UNPIVOT (nulls_after FOR column_name IN (*))) USING (column_name)
