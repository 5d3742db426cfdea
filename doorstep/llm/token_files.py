"""Token ids of a corpus as Parquet files that readers can take apart by column, row group and page.

Each row holds a document's id, its number of tokens and the tokens themselves
as a list column.  Files and rows follow the document id.  Ids are written with
dictionary encoding, and with delta encoding where a dictionary would not pay;
row groups and pages are kept small, and page indexes come with the format's
second version.  A reader that needs lengths or offsets reads no tokens, and one
that needs a few documents reads only their pages.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm.bpe import encoder, shared_definition
from doorstep.llm.ordered_files import read_ordered, with_earlier_total
from doorstep.llm.word_hashes import chunks, texts_of

#: Version 2 gives delta encoding beside dictionaries; sizes are in bytes.
FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``doc_id`` and ``text`` of ``docs`` into token files under ``path``.

    Every document ends with ``end_id``, so a null or empty text has one token.
    Documents without an id come first; repeated ones are all written.
    """
    definition = shared_definition(docs.sparkSession, tokenizer_file)
    end = struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition.value)
        for batch in batches:
            for first, part in chunks(texts_of(batch.column(1))):
                ids = [own.encode_bytes(text) + end for text in part]
                sizes = np.array([len(i) // 4 for i in ids], dtype=np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), pa.array(sizes), lists], names=["doc_id", "n_tokens", "tokens"])
        own.forget()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "doc_id long, n_tokens long, tokens array<int>").write.options(**FILE_OPTIONS).parquet(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("tokens")
        limits = np.asarray(lists.offsets) * 4
        data = memoryview(np.ascontiguousarray(np.asarray(lists.values), dtype="<u4")).cast("B")
        sums = [zlib.crc32(data[a:b]) for a, b in zip(limits, limits[1:])]
        kept = [batch.column(n) for n in ("doc_id", "n_tokens")]
        rest = [batch.column(n) for n in ("file_no", "file_row")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64()), *rest], names=["doc_id", "n_tokens", "ids_crc32", "file_no", "file_row"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: per document its first token's place in the whole stream, its length and a checksum."""
    rows = read_ordered(spark, path, "doc_id", "n_tokens", "tokens").mapInArrow(
        _checksums, "doc_id long, n_tokens long, ids_crc32 long, file_no int, file_row long"
    )
    return with_earlier_total(rows, F.col("n_tokens"), "start").select("doc_id", "start", "n_tokens", "ids_crc32")


def read_tokens(spark: SparkSession, path: str, first_id: int, last_id: int) -> DataFrame:
    """The tokens of the documents from ``first_id`` to ``last_id``; other row groups and pages stay unread."""
    return spark.read.parquet(path).where(F.col("doc_id").between(first_id, last_id)).select("doc_id", "tokens")
