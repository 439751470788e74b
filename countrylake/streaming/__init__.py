"""Incremental ingestion with Structured Streaming: the seismic feed and indicator payloads."""

from countrylake.streaming.payloads import flatten_latest_pages, payload_observations, payload_stream_flatten
from countrylake.streaming.quakes import quake_stream_ingest
from countrylake.streaming.upsert import compact, stream_name, upsert_latest

__all__ = [
    "compact",
    "flatten_latest_pages",
    "payload_observations",
    "payload_stream_flatten",
    "quake_stream_ingest",
    "stream_name",
    "upsert_latest",
]
