"""End-to-end import of record files into the history table."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veleta.functions.times import utc_now
from veleta.operators.cleaning import clean_observations
from veleta.operators.ordering import number_rows
from veleta.plans import reports, storage
from veleta.plans.ingestion import load_records
from veleta.schemas import OBSERVATION_KEY
from veleta.sources.service import make_batch_id
from veleta.sources.store import Store
from veleta.sources.tables import HISTORY_TABLE


def import_records(
    store: Store, paths: Mapping[str, str], run: str, now: datetime | None = None
) -> DataFrame:
    """Load the files at each format's path, clean them together and append them to the history.

    Bad lines are quarantined, and the ``import`` report accounts for every record. Source ids may
    be missing or collide, so the rows form a new batch and get ids not yet used in the history.
    Returns the appended rows. Idempotent: repeating ``run`` appends nothing more.
    """
    now = now or utc_now()
    loaded = [
        load_records(store, path, fmt, f"{run}.{fmt}") for fmt, path in paths.items()
    ]
    records = reduce(DataFrame.unionByName, loaded)
    if run not in store.runs(HISTORY_TABLE):
        max_obs_id, max_batch_id = (
            store.read(HISTORY_TABLE).agg(F.max("obs_id"), F.max("batch_id")).first()
        )
        id_columns = {
            "obs_id": F.col("pos") + (max_obs_id or 0),
            "batch_id": F.lit(max(make_batch_id(now), (max_batch_id or 0) + 1)),
        }
        numbered = number_rows(clean_observations(records), OBSERVATION_KEY)
        storage.append_history(
            store, numbered.withColumns(id_columns).drop("pos"), now, run
        )
    appended = store.read(HISTORY_TABLE, run)
    reports.write_import_report(store, records, appended)
    return appended
