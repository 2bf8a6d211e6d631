"""Readers for the report tables and stored sub-event points."""

from stormlens.sources.reports import conform, read_reports, typed_damage
from stormlens.sources.sub_events import read_sub_events
from stormlens.sources.tables import read_table, table_path

__all__ = ["conform", "read_reports", "typed_damage", "read_sub_events", "read_table", "table_path"]
