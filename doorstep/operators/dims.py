"""Label-to-id lookups against small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labels of a dimension that every task may hold.
BROADCAST_LABELS = 100_000


def lookup_join(df: DataFrame, dim: DataFrame, label: str, key: str) -> DataFrame:
    """Attach ``dim``'s ``key`` to ``df`` by exact ``label``; unmatched rows keep a NULL id.

    No broadcast is forced: a label dimension has one row per distinct label,
    which the data, not the code, bounds.  Adaptive execution measures the
    dimension at run time and broadcasts it when it is under the broadcast
    threshold, and falls back to a sort-merge join (with skew splitting of a
    hot label's partition) beyond it.  A dimension that went through
    `counted_dimension` is broadcast from the start if it has few rows.
    """
    return df.join(dim.select(label, key), label, "left")


def counted_dimension(dim: DataFrame) -> DataFrame:
    """``dim``, marked for broadcast if a count finds at most `BROADCAST_LABELS` rows.

    ``dim`` should be a stored table, as counting reads it.  Few labels are the
    case in which a shuffle on them would put whole shares of the other side into
    single tasks.
    """
    return F.broadcast(dim) if dim.count() <= BROADCAST_LABELS else dim
