"""Cut passages of words that stand earlier in the corpus.

Substring deduplication by difference-cover anchors: see `repeats`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from facetwork.llm.repeats import Search, bucket_count, remove_repeats

_BUCKET_BYTES = 64 << 20


def word_symbols(text: bytes) -> np.ndarray:
    """One hash per word; words are what white space (in ASCII) separates."""
    return np.fromiter(map(xxh3_64_intdigest, text.split()), "u8")


def _keep_words(texts: list[bytes | None], sizes: np.ndarray, covered: np.ndarray) -> dict[str, pa.Array]:
    kept, removed, ends = [], [], np.cumsum(sizes)
    for text, n, end in zip(texts, sizes, ends):
        cut = covered[end - n:end]
        words = np.array((text or b"").split(), object)
        kept.append(b" ".join(words[~cut]))
        removed.append(int(cut.sum()))
    return {"kept": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": pa.array(sizes, pa.int64()),
            "n_removed": pa.array(removed, pa.int64())}


def cut_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kept, n_words, n_removed) of every document.

    A window is that many consecutive words of one document.  Every word of a
    window whose words also start earlier (in a smaller id, or before it in the
    same document) is removed; windows are judged on the texts as they came.
    `kept` has the other words, one space apart.  Null, empty and blank texts
    have no words.  Repeated ids are ordered by text, null ids come last; other
    columns are ignored; an empty table gives an empty result.
    """
    search = Search(window, 13, word_symbols, bucket_count(docs, text_col, _BUCKET_BYTES))
    return remove_repeats(docs, search, _keep_words, "kept string, n_words long, n_removed long", id_col, text_col)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated passages of twenty words, as a digest."""
    return cut_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
