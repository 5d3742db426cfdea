"""Version rule and surrogate keys.

Version rule: for one key, the row from the greatest file name wins; within
that file the row whose remaining columns are greatest, compared in column
order (binary for text, NULL lowest).  Rows without a file (catalog rows the
warehouse started with) lose to any loaded row.

The rule is a ``max`` over a struct, so it is computed with a partial
(map-side) aggregate: a hot key collapses to one row per input partition
before the shuffle, and a repeated row costs nothing.  ``max`` is also
associative, which makes an upsert the same aggregate over the stored
winners plus the new rows, in any batch split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_FILE = "version_file"


def latest_per_key(
    df: DataFrame, key: Sequence[str], values: Sequence[str], version: str = VERSION_FILE
) -> DataFrame:
    """One row per key holding the winning version's ``values`` and ``version``."""
    key, values = list(key), list(values)
    winner = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in values]))
    return (
        df.groupBy(*key)
        .agg(winner.alias("_winner"))
        .select(*key, *[F.col("_winner")[c].alias(c) for c in values], F.col("_winner")[version].alias(version))
    )


def assign_surrogate_keys(
    labels: DataFrame,
    existing: DataFrame,
    label: str,
    key: str,
    first_seen: str = "first_file",
) -> DataFrame:
    """Keep existing ids and number unseen labels after the current maximum.

    ``labels`` holds (label, first_file): each label and the first file that
    carried it.  New labels are numbered by first file, then by label in
    binary order, which equals numbering each file's new labels in sort
    order after the greatest id so far, file after file.  Ids never change
    once given.  The window only ranks labels that are new to the warehouse,
    a small set bounded by the label vocabulary, never by row counts.
    """
    known = existing.select(F.col(key).cast("int").alias(key), F.col(label))
    new = labels.where(F.col(label).isNotNull()).join(known.select(label), label, "left_anti")
    base = existing.agg(F.coalesce(F.max(F.col(key).cast("int")), F.lit(0)).alias("m")).scalar()
    order = Window.orderBy(F.col(first_seen), F.col(label))
    numbered = new.select((base + F.row_number().over(order)).cast("int").alias(key), F.col(label))
    return known.unionByName(numbered)


def first_seen_labels(rows: DataFrame, label: str, file_col: str = "source_file") -> DataFrame:
    """(label, first_file) for every label in ``rows``."""
    return rows.groupBy(label).agg(F.min(file_col).alias("first_file"))
