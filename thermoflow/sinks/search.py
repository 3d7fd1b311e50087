"""Search index sink: JSON documents with an identity derived from the data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def documents(df: DataFrame, doc_id: Column, fields: Sequence[str]) -> DataFrame:
    """``doc_id, source``: the document identity and its JSON body."""
    return df.select(doc_id.alias("doc_id"), F.to_json(F.struct(*fields)).alias("source"))


def message_doc_id(topic: str = "topic", partition: str = "partition", offset: str = "offset") -> Column:
    """A document id made from the message coordinates, so a retried write replaces."""
    return F.concat_ws("/", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))


def bulk_index(docs: DataFrame, index: str, client_factory: Callable[[], object], batch: int = 500) -> None:
    """Index documents per partition in bulk requests; each action carries its ``_id``.

    ``client_factory`` builds a client with ``bulk(operations)`` taking a list of
    ``(action, source_json)`` pairs.
    """

    def write(rows):
        client = client_factory()
        ops = []
        for row in rows:
            ops.append(({"index": {"_index": index, "_id": row["doc_id"]}}, row["source"]))
            if len(ops) >= batch:
                client.bulk(ops)
                ops = []
        if ops:
            client.bulk(ops)

    docs.select("doc_id", "source").foreachPartition(write)
