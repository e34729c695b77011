"""The whole monitoring chain as streams: review messages to dashboard series.

Review messages are scored into a rated topic; the window statistics stream
reads that topic and publishes every window after each batch to a statistics
topic; the gauge export turns statistics messages into stored samples; the
review dashboard is drawn from the stored samples.  Topics are folders, so the
chain runs and restarts without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewpulse.operators import series as S
from reviewpulse.plans.panels import REVIEW_PANELS, review_panels
from reviewpulse.sources.topics import FolderTopic
from reviewpulse.storage import work_path
from reviewpulse.streaming.jobs import (export_review_gauges_stream, score_review_stream,
                                        window_statistics_from)


def end_to_end_review_monitoring(spark: SparkSession, tables_dir: str,
                                 work_dir: str | None = None) -> DataFrame:
    """Score, aggregate, export and draw: the review dashboard series of the chain."""
    base = work_dir or work_path(spark, "streams", "end_to_end", fresh=True)
    rated = FolderTopic(f"{base}/topics/hotel-reviews-ratings", "hotel-reviews-ratings")
    statistics = FolderTopic(f"{base}/topics/statistics", "statistics")
    score_review_stream(spark, tables_dir, f"{base}/scored", f"{base}/checkpoints/score",
                        rated_topic=rated)
    window_statistics_from(spark, rated.read_stream(spark), f"{base}/windows",
                           f"{base}/checkpoints/windows", topic=statistics)
    samples = export_review_gauges_stream(spark, tables_dir, f"{base}/samples", f"{base}/checkpoints/samples",
                                          source=statistics.read_stream(spark))
    stored = samples.where(F.col("metric").isin(list(REVIEW_PANELS.values())))
    # Draw up to the first grid instant at or after the newest exported sample.
    step_us = S.STEP_S * 1_000_000
    newest = stored.agg(F.max(F.unix_micros("ts")).alias("m")).first()["m"] or 0
    end_us = -(-newest // step_us) * step_us
    return review_panels(S.resample(stored, end_us=end_us))
