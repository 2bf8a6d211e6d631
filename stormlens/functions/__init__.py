"""Column expressions shared by the analyses; all are built-in Spark SQL."""

from stormlens.functions.counts import count_problem, parse_count, trim_space
from stormlens.functions.geo import geo_point, grid_cell
from stormlens.functions.predicates import in_labels, known, mentions_any, not_in_labels
from stormlens.functions.text import phrases, tokens
from stormlens.functions.time import day_of, hour_of, hours_between, whole_seconds_between

__all__ = [
    "count_problem", "parse_count", "trim_space", "geo_point", "grid_cell", "in_labels",
    "known", "mentions_any", "not_in_labels", "phrases", "tokens", "day_of", "hour_of",
    "hours_between", "whole_seconds_between",
]
