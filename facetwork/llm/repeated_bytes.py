"""Cut strings of bytes that stand earlier in the corpus.

A difference-cover sample of the suffixes decides which suffixes can have a long
common start at all; those are dealt into buckets and sorted one bucket at a
time.  Only equal starts matter here, not their order, so hashes are sorted
instead of the suffixes: see `repeats`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from facetwork.llm.repeats import Search, bucket_count, remove_repeats

_BUCKET_BYTES = 24 << 20
_BYTE_SYMBOLS = np.array([xxh3_64_intdigest(bytes([b])) for b in range(256)], "u8")


def byte_symbols(text: bytes) -> np.ndarray:
    """One hash per byte."""
    return _BYTE_SYMBOLS[np.frombuffer(text, np.uint8)]


def _keep_bytes(texts: list[bytes | None], sizes: np.ndarray, covered: np.ndarray) -> dict[str, pa.Array]:
    kept, spans, ends = [], [], np.cumsum(sizes)
    for text, n, end in zip(texts, sizes, ends):
        cut = covered[end - n:end]
        edges = np.flatnonzero(np.diff(np.r_[False, cut, False].astype(np.int8))).reshape(-1, 2)
        spans.append([{"start": int(a), "length": int(b - a)} for a, b in edges])
        kept.append(np.frombuffer(text or b"", np.uint8)[~cut].tobytes())
    return {"kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(sizes, pa.int64()),
            "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))}


def cut_repeated_bytes(docs: DataFrame, window: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kept, n_bytes, removed) of every document.

    Every byte (of the UTF-8 text) covered by a string of `window` bytes that
    also starts earlier (in a smaller id, or before it in the same document) is
    removed; overlaps count, and strings are judged on the texts as they came.
    `kept` has the other bytes, `removed` the longest runs taken out.  Null
    texts count as empty.  Repeated ids are ordered by text, null ids come
    last; other columns are ignored; an empty table gives an empty result.
    """
    search = Search(window, 57, byte_symbols, bucket_count(docs, text_col, _BUCKET_BYTES))
    return remove_repeats(docs, search, _keep_bytes, "kept binary, n_bytes long, removed array<struct<start:long,length:long>>",
                          id_col, text_col)


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of a hundred bytes, as a digest."""
    return cut_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        F.col("id").alias("doc_id"), "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
