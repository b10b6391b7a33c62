"""The streaming scoring job over the scoring request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapse.operators.scoring import S0
from lapse.session import run_dir
from lapse.sources.tables import REQUESTS, read_table, table_path
from lapse.streaming.scoring import StreamScorer, request_stream


def stream_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the request table as a stream (all available files, then stop)
    and return the sink's content."""
    schema = read_table(spark, base_dir, REQUESTS).schema
    scorer = StreamScorer(spark, run_dir(spark, "stream_scoring"), S0, 0.5)
    # As a pattern, the path may name a folder of files or a single file.
    query = scorer.start(request_stream(spark, table_path(base_dir, f"{{{REQUESTS}}}"), schema))
    query.awaitTermination()
    return scorer.predictions()
