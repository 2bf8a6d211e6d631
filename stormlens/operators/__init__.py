"""Reusable DataFrame operators, none tied to a column name.

Each is a short composition of built-in Spark operators chosen so that the
heavy step is an aggregation with a map-side partial stage: a hot key (one
place may hold a tenth or more of all rows) is combined on every mapper
before anything is shuffled.
"""

from stormlens.operators.aggregate import (
    attach_group_total,
    bucket_totals,
    keyword_counts,
    keyword_counts_by,
    stack_metrics,
    with_share,
)
from stormlens.operators.partitioning import spread_narrow
from stormlens.operators.select import (
    co_occurring,
    exclude_pairs,
    first_point_per_key,
    locate,
    one_per_key,
    rank_within,
    recode,
    top_key,
    top_per_group,
)

__all__ = [
    "attach_group_total", "bucket_totals", "keyword_counts", "keyword_counts_by", "stack_metrics", "with_share",
    "co_occurring", "exclude_pairs", "first_point_per_key", "locate", "one_per_key", "rank_within",
    "recode", "spread_narrow", "top_key", "top_per_group",
]
