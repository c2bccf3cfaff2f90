"""Toxicity of texts: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadveil.llm.storage import sampled

#: Lengths of the n-grams, slots they are hashed to, and slots that the classifier may use.
LENGTHS, SLOTS, USED = (5, 8, 10), 1 << 20, 1500
#: Bytes of a text that are hashed at once.
PIECE = 1 << 20
NONE = np.zeros(0, dtype=np.uint32)
BLANKS = bytes.maketrans(b"\t\n\r\x0b\x0c", b"     ")


def slots(text: str | None) -> Iterator[np.ndarray]:
    """Hash slots of all n-grams of a text in lower case, piece by piece; pieces overlap, so none is lost."""
    data = f" {text or ''} ".lower().encode().translate(BLANKS)
    longest = max(LENGTHS)
    for at in range(0, len(data), PIECE):
        codes = np.frombuffer(data[at : at + PIECE + longest - 1], np.uint8).astype(np.uint32)
        total = np.zeros(len(codes), dtype=np.uint32)
        for n in range(longest):
            if n >= len(codes):
                break
            total = total[: len(codes) - n] + codes[n:] * np.uint32(pow(0x9E3779B1, n + 1, 1 << 32))
            if n + 1 in LENGTHS:
                mixed = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
                yield mixed >> np.uint32(32 - SLOTS.bit_length() + 1)


def present(text: str | None) -> np.ndarray:
    """The distinct slots of a text."""
    return np.unique(np.concatenate([NONE, *slots(text)]))


def fit(found: list[np.ndarray], toxic: np.ndarray, share: float, strength: float = 3.0, steps: int = 12) -> np.ndarray:
    """A weight for each slot, and the intercept as the last value.

    ``found`` holds the slots present in each text.  Presence is scaled by the
    slot's log-count ratio, and the slots whose ratio is best supported enter a
    logistic regression.  ``share`` is the part of toxic texts to expect; the
    classes are weighted to match it.
    """
    weights = np.zeros(SLOTS + 1)
    if not toxic.any() or toxic.all():
        weights[-1] = 5.0 if len(toxic) and toxic.all() else -5.0
        return weights
    count = lambda rows: np.bincount(np.concatenate([found[i] for i in np.flatnonzero(rows)]), minlength=SLOTS)
    bad, good = count(toxic), count(~toxic)
    ratio = np.log((bad + 1) / (toxic.sum() + 2)) - np.log((good + 1) / ((~toxic).sum() + 2))
    support = np.abs(ratio) * np.sqrt(bad + good)
    used = np.sort(np.argpartition(-support, USED)[:USED])
    x = np.zeros((len(found), USED), dtype=np.float32)
    for row, slots_there in zip(x, found, strict=True):
        row[np.isin(used, slots_there, assume_unique=True)] = 1
    x *= ratio[used].astype(np.float32)
    each = np.where(toxic, share / toxic.mean(), (1 - share) / (1 - toxic.mean())) / len(toxic)
    each = each.astype(np.float32) * len(toxic)
    x = np.column_stack([x, np.ones(len(x), dtype=np.float32)])
    keep_small = np.full(USED + 1, strength)
    keep_small[-1] = 1e-6
    w = np.zeros(USED + 1)
    w[-1] = np.log(share / (1 - share))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (each * (p - toxic)) + keep_small * w
        curve = (x * (each * np.maximum(p * (1 - p), 1e-4))[:, None].astype(np.float32)).T @ x + np.diag(keep_small)
        w -= np.linalg.solve(curve, slope)
    weights[used] = w[:-1] * ratio[used]
    weights[-1] = w[-1]
    return weights


def score(weights: np.ndarray, text: str | None) -> float:
    hits = [s[weights[s] != 0] for s in slots(text)]
    total = weights[np.unique(np.concatenate([NONE, *hits]))].sum() + weights[-1]
    return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = 1500, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Weights from ``labels (doc_id, toxic)`` and the texts of a bounded sample of them.

    Of the toxic rows about ``sample_rows`` are taken at most and of the others twice
    as many, by the hash of the id.  One task fits them; the driver gets the
    weights that are not zero.  Rows with a null label teach nothing.
    """
    known = labels.where("toxic is not null").select(F.col("doc_id").alias(id_col), (F.col("toxic") == 1).alias("toxic"))
    totals = known.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    chosen = [sampled(known.where(F.col("toxic") == kind), id_col, n) for kind, n in ((True, sample_rows), (False, 2 * sample_rows))]
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen[0].unionByName(chosen[1])), id_col).select(text_col, "toxic")

    def one_fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, toxic = [], []
        for batch in batches:
            found += [present(x) for x in batch.column(0).to_pylist()]
            toxic += batch.column(1).to_pylist()
        weights = fit(found, np.array(toxic, dtype=bool), totals)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["slot", "weight"])

    weights = np.zeros(SLOTS + 1)
    for slot, weight in sample.repartition(1).mapInArrow(one_fit, "slot long, weight double").collect():
        weights[slot] = weight
    return weights


def toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row, between 0 and 1; a null text scores like an empty one."""
    used = np.flatnonzero(weights)
    model = docs.sparkSession.sparkContext.broadcast((used, weights[used]))
    kind = docs.schema[id_col].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS + 1)
        table[model.value[0]] = model.value[1]
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([score(table, x) for x in batch.column(1).to_pylist()], pa.float64())], [id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(rows, f"`{id_col}` {kind}, score double")
