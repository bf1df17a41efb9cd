"""Continuous versions of the loads and counts with Structured Streaming.

Sources are folders (or globs) that raw files arrive in.  Every query keeps its
progress in a checkpoint folder, so it can be stopped and restarted at any point and
resumes exactly where it left off.  Loads append through the file sink, which commits
each micro-batch once; counts keep their running totals in the state store and write
each micro-batch's updated keys to a changelog that :func:`current_counts` folds.
Complaint alerts keep a log of the complaints themselves.
"""

from reviewhouse.streaming.alerts import complaint_alerts, complaint_clusters, stream_complaint_alerts
from reviewhouse.streaming.counts import (
    current_counts,
    snapshot_counts,
    stream_checkin_counts,
    stream_daily_review_counts,
)
from reviewhouse.streaming.loads import StreamSource, stream_load, stream_review_sentiment

__all__ = [
    "StreamSource",
    "complaint_alerts",
    "complaint_clusters",
    "current_counts",
    "snapshot_counts",
    "stream_checkin_counts",
    "stream_complaint_alerts",
    "stream_daily_review_counts",
    "stream_load",
    "stream_review_sentiment",
]
