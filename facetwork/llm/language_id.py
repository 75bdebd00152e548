"""Language identification with one character language model per language.

Each language gets an interpolated Kneser-Ney model of four characters.  All
models share one sorted array of packed four-character keys with a row of log
probabilities, so a whole text is scored for every language in one search.  A
text gets the language of lowest cross-entropy per character, unless that is
out of line with what held-back texts of the language show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "und"
ORDER = 4
_SPACE = 32
# Texts are scored together in blocks of about so many characters.
_BLOCK = 1 << 18
# Short texts are judged as if they went on like a typical text for so many characters.
TYPICAL_CHARS = 60


@dataclass
class LanguageModels:
    """Everything a prediction needs; its size is bounded by the training sample."""

    langs: list[str]
    grams: list[np.ndarray]     # per order from 1: sorted packed characters
    logp: list[np.ndarray]      # per order: rows of log probabilities, a column per language
    backoff: list[np.ndarray]   # per order: log weight that a history leaves to shorter ones
    typical: np.ndarray         # per language: usual cross-entropy
    limit: np.ndarray           # per language: cross-entropy above which a text is rejected


@cache
def _letter_codes() -> np.ndarray:
    """Code of every 16-bit character: itself for letters, a space for all else."""
    return np.array([c if chr(c).isalpha() else _SPACE for c in range(1 << 16)], np.uint64)


def letters(text: str) -> np.ndarray:
    """Lower-cased letter codes with single spaces between words, starting with one; empty without letters."""
    cp = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    codes = _letter_codes()[np.where(cp < 1 << 16, cp, 0)]
    if (high := cp >= 1 << 16).any():
        codes[high] = [0xE000 + c % 0x1900 if chr(c).isalpha() else _SPACE for c in cp[high]]
    keep = codes != _SPACE
    if not keep.any():
        return codes[:0]
    keep[1:] |= keep[:-1]
    return np.r_[np.uint64(_SPACE), codes[keep]]


def pack(codes: np.ndarray) -> np.ndarray:
    """Every character with the three before it (spaces before the start), 16 bits each."""
    x = np.r_[np.full(ORDER - 1, _SPACE, np.uint64), codes]
    out = x[ORDER - 1:].copy()
    for back in range(1, ORDER):
        out |= x[ORDER - 1 - back:len(x) - back] << np.uint64(16 * back)
    return out


def _split(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Histories of packed characters, and where each distinct one starts in sorted order."""
    history = packed >> np.uint64(16)
    return history, np.flatnonzero(np.r_[True, history[1:] != history[:-1]])


def fit_models(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Kneser-Ney models from the sorted packed characters of each language and their counts."""
    langs = sorted(counts)
    low = [np.uint64((1 << 16 * n) - 1) for n in range(ORDER + 1)]
    own = {}
    for lang in langs:
        grams, n = counts[lang]
        per_order = {ORDER: (grams, n.astype(float))}
        for order in range(ORDER - 1, 0, -1):
            per_order[order] = np.unique(per_order[order + 1][0] & low[order], return_counts=True)
        own[lang] = per_order
    grams = [np.unique(np.concatenate([own[x][order][0] for x in langs])) for order in range(1, ORDER + 1)]
    logp, backoff = [], []
    alphabet = len(grams[0]) + 1
    for order, keys in enumerate(grams, 1):
        p = np.empty((len(keys), len(langs)), np.float32)
        leave = np.zeros((len(grams[order - 2]) if order > 1 else 1, len(langs)), np.float32)
        for k, lang in enumerate(langs):
            g, n = own[lang][order]
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            history, starts = _split(g)
            total, kinds = np.add.reduceat(n, starts), np.diff(np.r_[starts, len(g)])
            left = np.ones(leave.shape[0])
            left[np.searchsorted(grams[order - 2], history[starts]) if order > 1 else [0]] = discount * kinds / total
            shorter = np.exp(logp[-1][np.searchsorted(grams[order - 2], keys & low[order - 1]), k]) if order > 1 else 1 / alphabet
            at = np.searchsorted(grams[order - 2], keys >> np.uint64(16)) if order > 1 else np.zeros(len(keys), int)
            if order > 1:
                at = np.minimum(at, len(grams[order - 2]) - 1)
                known = grams[order - 2][at] == keys >> np.uint64(16)
            else:
                known = True
            prob = np.where(known, left[at], 1.0) * shorter
            prob[np.searchsorted(keys, g)] += (n - discount) / np.repeat(total, kinds)
            p[:, k], leave[:, k] = np.log(prob), np.log(left)
        logp.append(p)
        backoff.append(leave)
    none = np.zeros(len(langs))
    return LanguageModels(langs, grams, logp, backoff, none, none + np.inf)


def log_probabilities(m: LanguageModels, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Log probability of every packed character under every language."""
    keys = m.grams[order - 1]
    at = np.minimum(np.searchsorted(keys, packed), len(keys) - 1)
    out = m.logp[order - 1][at]
    missing = np.flatnonzero(keys[at] != packed)
    if len(missing):
        rest = packed[missing]
        if order == 1:
            out[missing] = m.backoff[0][0] - np.log(len(keys) + 1)
        else:
            history, known = rest >> np.uint64(16), m.grams[order - 2]
            h = np.minimum(np.searchsorted(known, history), len(known) - 1)
            weight = np.where((known[h] == history)[:, None], m.backoff[order - 1][h], 0)
            out[missing] = weight + log_probabilities(m, rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
    return out


def text_losses(m: LanguageModels, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Scored characters of every text, and its summed loss under every language."""
    n, loss = np.zeros(len(texts), int), np.zeros((len(texts), len(m.langs)))
    block: list[tuple[int, np.ndarray]] = []

    def score() -> None:
        sizes = [len(x) for _, x in block]
        lp = log_probabilities(m, np.concatenate([x for _, x in block]))
        loss[[i for i, _ in block]] -= np.add.reduceat(lp, np.r_[0, np.cumsum(sizes)[:-1]], axis=0, dtype=float)
        block.clear()

    for i, text in enumerate(texts):
        packed = pack(letters(text or ""))
        n[i] = len(packed)
        for start in range(0, len(packed), _BLOCK):
            block.append((i, packed[start:start + _BLOCK]))
            if sum(len(x) for _, x in block) >= _BLOCK:
                score()
    if block:
        score()
    return n, loss


def judge(m: LanguageModels, n: np.ndarray, loss: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language, its probability at the evidence of a short sentence, and whether it is accepted."""
    if not len(n):
        return np.zeros(0, int), np.zeros(0), np.zeros(0, bool)
    each = loss / np.maximum(n, 1)[:, None]
    best = each.argmin(1)
    gap = (each - each.min(1, keepdims=True)) * np.minimum(n, 40)[:, None]
    rows = np.arange(len(n))
    settled = (loss[rows, best] + TYPICAL_CHARS * m.typical[best]) / (n + TYPICAL_CHARS)
    return best, 1 / np.exp(-gap).sum(1), (n > 0) & (settled <= m.limit[best])


def _map_texts(df: DataFrame, run, schema: str) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield from run(b)
    return df.mapInArrow(each, schema)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          sample_chars: int = 8_000_000, tolerance: float = 1.0) -> LanguageModels | None:
    """Fit the models on whole labelled texts; None without labelled letters.

    At most about `sample_chars` characters are used, shared equally by the
    languages and chosen by a hash of the text; another quarter as many
    calibrate the rejection: a language's limit is the highest cross-entropy
    among its calibration texts plus `tolerance` (in nats).  A language too rare
    to be drawn is learnt from all its texts and never rejected.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()) \
        .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.sum(F.length("text")).alias("n")).collect() if r.n}
    if not sizes:
        return None
    share = {x: min(0.8, sample_chars / len(sizes) / n) for x, n in sizes.items()}
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    limit = F.element_at(F.create_map(*[F.lit(v) for kv in share.items() for v in kv]), F.col("lang"))
    drawn = rows.where(limit.isNotNull())

    def count(b: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        by: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
            by.setdefault(lang, []).append(pack(letters(text)))
        for lang, parts in by.items():
            g, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(g)), pa.array(g.view("i8")), pa.array(n)], ["lang", "g", "n"])

    def counted(part: DataFrame) -> pd.DataFrame:
        grams = _map_texts(part, count, "lang string, g long, n long")
        return grams.groupBy("lang", "g").agg(F.sum("n").alias("n")).toArrow().to_pandas()

    got = counted(drawn.where(draw < limit))
    if few := [x for x in sizes if x not in set(got["lang"])]:
        got = pd.concat([got, counted(drawn.where(F.col("lang").isin(few)))])
    if got.empty:
        return None
    counts = {}
    for lang, part in got.groupby("lang"):
        g, n = part["g"].to_numpy().view("u8"), part["n"].to_numpy()
        order = np.argsort(g)
        counts[lang] = (g[order], n[order])
    m = fit_models(counts)
    shared = spark.sparkContext.broadcast(m)

    def calibrate(b: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known = shared.value
        keep = [(x, t) for x, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()) if x in known.langs]
        n, loss = text_losses(known, [t for _, t in keep])
        k = [known.langs.index(x) for x, _ in keep]
        own = loss[np.arange(len(k)), k] if k else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in keep], pa.string()), pa.array(n), pa.array(own)], ["lang", "n", "loss"])

    seen = _map_texts(drawn.where((draw >= limit) & (draw < limit * 1.25)), calibrate, "lang string, n long, loss double") \
        .where("n > 0").toArrow().to_pandas()
    for k, lang in enumerate(m.langs):
        part = seen[seen["lang"] == lang]
        if len(part):
            m.typical[k] = part["loss"].sum() / part["n"].sum()
            m.limit[k] = ((part["loss"] + TYPICAL_CHARS * m.typical[k]) / (part["n"] + TYPICAL_CHARS)).max() + tolerance
    return m


def predict(docs: DataFrame, models: LanguageModels | None, text_col: str = "text") -> DataFrame:
    """Add lang_pred, lang_score and lang_accepted to every row.

    Whole texts are judged.  A null text, or one without any letter, gets
    `und`, score 0 and is not accepted; so does everything without models.
    Columns of those names are replaced, all others kept; repeated rows stay
    repeated, and an empty table gives an empty result.
    """
    new = ["lang_pred", "lang_score", "lang_accepted"]
    kept = docs.drop(*new)
    shared = docs.sparkSession.sparkContext.broadcast(models)
    types = {"lang_pred": "string", "lang_score": "double", "lang_accepted": "boolean"}
    schema = kept.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in new]).schema
    place, names = kept.columns.index(text_col), [*kept.columns, *new]

    def run(b: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        m = shared.value
        if m is None:
            lang, score, ok = [UNKNOWN] * b.num_rows, np.zeros(b.num_rows), np.zeros(b.num_rows, bool)
        else:
            n, loss = text_losses(m, b.column(place).to_pylist())
            best, score, ok = judge(m, n, loss)
            lang = [m.langs[i] if k else UNKNOWN for i, k in zip(best, n)]
            score = np.where(n > 0, score, 0.0)
        yield pa.RecordBatch.from_arrays([*b.columns, pa.array(lang, pa.string()), pa.array(score), pa.array(ok)], names)

    return _map_texts(kept, run, schema)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    models = train(docs.where("not held_out"))
    return predict(docs.select("doc_id", "held_out", "text"), models).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))
