"""Structured Streaming jobs.

Each job processes the available input in micro-batches and returns its persisted state. Rerun it with the
same ``out_dir`` to resume after an interruption or ingest new files: no input is lost or counted twice.
"""

from fitloom.streaming.churn import stream_churn_alerts
from fitloom.streaming.dating import (
    stream_daily_rating_stats,
    stream_gender_counts,
    stream_profile_rating_totals,
)
from fitloom.streaming.flowers import stream_flower_center_updates
from fitloom.streaming.recommendations import stream_recommendation_refresh
from fitloom.streaming.wine import stream_wine_summary

__all__ = [
    "stream_churn_alerts",
    "stream_daily_rating_stats",
    "stream_flower_center_updates",
    "stream_gender_counts",
    "stream_profile_rating_totals",
    "stream_recommendation_refresh",
    "stream_wine_summary",
]
