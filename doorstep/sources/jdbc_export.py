"""Copy warehouse tables and marts into a relational database, insert-or-update by key.

Rows go to a staging table with Spark's JDBC writer (``batchsize`` rows per
round trip, one connection per partition), then one set-based ``MERGE``
applies them to the target: matched keys are updated in every column,
unmatched keys inserted, nothing deleted.  The ``MERGE`` runs as the JDBC
``sessionInitStatement`` of a one-partition read of the staging table, the
documented hook for running a statement in a JDBC session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def merge_statement(target: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> str:
    """Standard SQL MERGE of ``staging`` into ``target`` on ``keys``."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    matched = f" WHEN MATCHED THEN UPDATE SET {updates}" if updates else ""
    return (
        f"MERGE INTO {target} t USING {staging} s ON ({on}){matched}"
        f" WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: dict[str, str] | None = None,
    batch_size: int = 5000,
    write_partitions: int | None = None,
) -> None:
    """Insert-or-update ``df`` into ``table`` at ``url`` by ``keys``.

    The target is created empty with ``df``'s columns when missing.
    ``write_partitions`` bounds the number of concurrent connections.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    df.limit(0).write.mode("append").jdbc(url, table, properties=props)
    out = df if write_partitions is None else df.coalesce(write_partitions)
    (
        out.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, staging, properties=props)
    )
    merge = merge_statement(table, staging, df.columns, keys)
    (
        df.sparkSession.read.format("jdbc")
        .options(**props)
        .option("url", url)
        .option("query", f"SELECT {keys[0]} FROM {staging} WHERE 1 = 0")
        .option("sessionInitStatement", merge)
        .load()
        .collect()
    )
