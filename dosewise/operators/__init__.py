"""DataFrame -> DataFrame building blocks used by the reports."""

from dosewise.operators.groups import eligible_keys, keep_groups
from dosewise.operators.joins import bounded_broadcast
from dosewise.operators.ranking import most_frequent, pair_rankings, rank_within, top_k
from dosewise.operators.records import current_records, distinct_records, latest_per_key

__all__ = [
    "bounded_broadcast",
    "eligible_keys",
    "current_records",
    "distinct_records",
    "keep_groups",
    "latest_per_key",
    "most_frequent",
    "pair_rankings",
    "rank_within",
    "top_k",
]
