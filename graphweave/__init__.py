"""graphweave: property-graph analytics on Spark DataFrames.

A graph is a pair of DataFrames (vertices keyed by ``id``, edges by
``src``/``dst``).  Operators are compositions of Spark joins, aggregations
and windows; iterative algorithms run one distributed round per step with
durable, resumable round state.
"""

from .graph import Graph
from .session import build_session, work_root

__all__ = ["Graph", "build_session", "work_root"]
