"""Run corpus pipeline stages with checkpoints so that an interrupted run can resume.

Each stage attempt writes a new directory, ``<output>/<stage>/<attempt>``, which is committed only
once the marker ``<output>/<stage>/_finished/<attempt>`` exists. Nothing is overwritten or deleted.
"""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from veleta.llm.corpus import read_corpus_table
from veleta.session import materialize
from veleta.sources.folders import Folder

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run the stages in order on ``documents`` in ``data_dir`` and return each persisted result.

    Stages already completed in ``output_dir`` are loaded instead of rerun, so use a new
    ``output_dir`` whenever the tables or the stages change. Raises ``ValueError`` if it holds a run
    on a different ``data_dir``.
    """
    source = str(data_dir).rstrip("/")
    docs = read_corpus_table(spark, data_dir)
    results = {}
    for name, stage in stages:
        stage_dir = f"{output_dir.rstrip('/')}/{name}"
        markers = Folder(spark, f"{stage_dir}/_finished")
        if completed_attempts := markers.names():
            attempt_id = completed_attempts[0]
            if (previous_source := markers.read_text(attempt_id)) != source:
                raise ValueError(
                    f"{output_dir} holds a run on {previous_source}, not on {source}"
                )
            docs = spark.read.parquet(f"{stage_dir}/{attempt_id}")
        else:
            attempt_id = uuid.uuid4().hex
            docs = materialize(
                stage(spark, docs, data_dir), f"{stage_dir}/{attempt_id}"
            )
            markers.create_text(attempt_id, source)
        logger.info("Stage %s is in %s/%s", name, stage_dir, attempt_id)
        results[name] = docs
    return results
