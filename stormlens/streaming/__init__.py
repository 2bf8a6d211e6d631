"""Structured Streaming versions of the dashboard analyses.

Sources are folders of Parquet files that grow as reports and tweets are
delivered. Every query keeps its progress and state in a checkpoint, so a
stopped job resumes where it left off without losing or double-counting
rows.
"""

from stormlens.streaming.sinks import append_changes, latest_rows, read_appended
from stormlens.streaming.sources import read_stream

__all__ = ["append_changes", "latest_rows", "read_appended", "read_stream"]
