"""Quality rules with an isolation forest over the rules' statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadveil.llm.storage import sampled, stored
from roadveil.llm.wordhash import covered, windows, word_hashes

#: What the forest looks at: square roots of shares among characters, lines and words, and the mean word length L as
#: L / (L + LONG_WORD).  All lie between 0 and 1, so one extreme document can't stretch the range that splits are drawn from.
FEATURES = ["symbols", "capitals", "exclamations", "repeated_lines", "repeated_words", "words_like_the_one_before", "word_length"]
#: Characters, words and lines added to each text's own before taking shares, so that one capital in a short text means little.
PAD, PAD_WORDS, PAD_LINES = 100, 20, 5
LONG_WORD = 10
#: The share of good documents at either end of a statistic that does not count as its usual range.
TAIL = 0.001
#: Scores are compared in steps of one over this.
STEPS = 10_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _bytes_in(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


SYMBOLS, CAPITALS, EXCLAMATIONS = _bytes_in(b"#*$%&|<>"), _bytes_in(bytes(range(65, 91))), _bytes_in(b"!")
BLANKS, INNER = _bytes_in(b" \t\n\r\x0b\x0c"), _bytes_in(bytes(range(0x80, 0xC0)))


def too_short_or_repetitive() -> Column:
    """Under 10 words, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def text_statistics(data: bytes) -> tuple[list[int], list[float]]:
    """The counts of :data:`COUNTS` and the :data:`FEATURES` of one UTF-8 text."""
    words = word_hashes(data)
    n = len(words)
    grams = windows(words, 5)
    ordered = np.sort(grams)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    n_repeat = int(covered(np.flatnonzero(np.isin(grams, again)), 5, n).sum()) if len(again) else 0
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    n_dup = len(lines) - len(set(lines))
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    count = lambda table: int(bytes_seen[table].sum())
    chars = len(data) - count(BLANKS) - count(INNER)
    n_same = int((words[1:] == words[:-1]).sum())
    shares = [count(x) / (chars + PAD) for x in (SYMBOLS, CAPITALS, EXCLAMATIONS)]
    shares += [n_dup / (len(lines) + PAD_LINES), n_repeat / (n + PAD_WORDS), n_same / (n + PAD_WORDS)]
    length = (chars + PAD) / (n + PAD_WORDS)
    return [n, chars, count(SYMBOLS), n_dup, n_repeat], [*(x**0.5 for x in shares), length / (length + LONG_WORD)]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, counts..., features)`` for every row; a null text counts as empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            got = [text_statistics(x or b"") for x in batch.column(1).cast(pa.binary()).to_pylist()]
            counts = np.array([c for c, _ in got], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, counts.T), pa.array([f for _, f in got], pa.list_(pa.float64()))],
                [id_col, *COUNTS, "features"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(rows, f"`{id_col}` {kind}, {', '.join(f'{c} long' for c in COUNTS)}, features array<double>")


def beyond(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How far each value lies outside its range."""
    return np.maximum(rows - high, 0) + np.maximum(low - rows, 0)


class IsolationForest:
    """Trees of random splits; a row that few splits set apart is an anomaly.

    Each tree sees ``sample`` rows and splits to depth ``log2(sample)``.  Splits
    lie anywhere between 0 and ``most``, not only where the sample has values:
    a tree that saw no symbols still sets apart a row full of them.  The
    tree is stored as a full binary heap, so scoring is a loop over levels.
    """

    def __init__(self, rows: np.ndarray, most: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth = max(1, int(np.ceil(np.log2(min(sample, max(2, len(rows)))))))
        size = (2 << self.depth) - 1
        self.feature = np.zeros((trees, size), dtype=np.int64)
        self.cut = np.full((trees, size), np.inf)
        self.length = np.zeros((trees, size))
        for t in range(trees):
            part = rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)] if len(rows) else rows
            self._grow(t, 0, 0, part, np.zeros(len(most)), most, rng)
        self.usual = max(float(self._left(np.array(min(sample, len(rows))))), 1e-9)

    @staticmethod
    def _left(n: np.ndarray) -> np.ndarray:
        """Mean path length of an unsuccessful search among ``n`` rows."""
        m = np.maximum(n, 2).astype(float)
        return np.where(n > 1, 2 * (np.log(m - 1) + np.euler_gamma) - 2 * (m - 1) / m, 0.0) if np.any(n > 2) else np.where(n > 1, 1.0, 0.0)

    def _grow(self, t: int, node: int, depth: int, rows: np.ndarray, low: np.ndarray, high: np.ndarray, rng: np.random.Generator) -> None:
        open_to = np.flatnonzero(high > low)
        if depth == self.depth or len(rows) < 2 or not len(open_to):
            self.length[t, node] = depth + float(self._left(np.array(len(rows))))
            self.feature[t, node] = -1
            return
        f = rng.choice(open_to)
        cut = rng.uniform(low[f], high[f])
        self.feature[t, node], self.cut[t, node] = f, cut
        at = np.arange(len(low)) == f
        self._grow(t, 2 * node + 1, depth + 1, rows[rows[:, f] <= cut], low, np.where(at, cut, high), rng)
        self._grow(t, 2 * node + 2, depth + 1, rows[rows[:, f] > cut], np.where(at, cut, low), high, rng)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher means fewer splits were needed."""
        total = np.zeros(len(rows))
        for feature, cut, length in zip(self.feature, self.cut, self.length, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                f = feature[node]
                inner = f >= 0
                node = np.where(inner, 2 * node + 1 + (rows[np.arange(len(rows)), f] > cut[node]), node)
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def calibrate(at: np.ndarray, good: np.ndarray, bad: np.ndarray, spare: float) -> float:
    """The score above which a row is rejected: at most a share ``spare`` of the good rows lies above it.

    ``good`` and ``bad`` are the numbers of rows at each of the rising scores
    ``at``.  Among such scores the one is taken that separates best.  Without
    good or bad rows nothing is rejected.
    """
    if not good.sum() or not bad.sum():
        return float("inf")
    lost, caught = (1 - x.cumsum() / x.sum() for x in (good, bad))
    gain = np.where(lost <= spare, caught - lost, -1)
    return float(at[np.argmax(gain)]) if gain.max() > 0 else float("inf")


def judge_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, spare: float = 0.005, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels (doc_id, quality)`` holds known good (1) and bad (0) documents.
    The forest looks at how far each statistic lies outside the range that good
    documents have, and grows on about ``sample_rows`` labelled
    rows at most, those with the smallest id hash: the good ones and a bad one for
    every hundred of them, since a crowd of anomalies would hide itself.  The
    rejection score is set on all labelled rows; of the good ones at most a
    share ``spare`` may lie above it.  Documents under 10 words, or with more than a fifth of
    their words in repeated 5-word windows, fail outright.  A null text counts
    as empty and so fails; rows with a null or repeated id are judged by their
    own text.  Without labelled rows only the outright rules reject.
    """
    measured = stored(measure(docs, id_col, text_col), "statistics")
    known = labels.where("quality is not null").groupBy(F.col("doc_id").alias(id_col)).agg(F.min("quality").alias("quality"))
    sample = measured.where(~too_short_or_repetitive()).join(sampled(known, id_col, sample_rows), id_col).select("features", "quality").toPandas()
    rows = np.array(sample["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    good = sample["quality"].to_numpy() == 1
    few = rows[~good][: max(1, int(good.sum()) // 100)]
    ends = measured.select(*(f(F.col("features")[i]) for f in (F.min, F.max) for i in range(len(FEATURES)))).first()
    least, most = np.array([x or 0 for x in ends], dtype=float).reshape(2, -1)
    low, high = np.quantile(rows[good], [TAIL, 1 - TAIL], axis=0) if good.any() else (least, most)
    forest = IsolationForest(beyond(np.concatenate([rows[good], few]), low, high), np.maximum(beyond(least, low, high), beyond(most, low, high)))

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("features").to_pylist(), dtype=float).reshape(-1, len(FEATURES))
            yield batch.drop_columns(["features"]).append_column("anomaly", pa.array(forest.score(beyond(x, low, high))))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in measured.schema if f.name != "features")
    scored = stored(measured.mapInArrow(verdicts, f"{fields}, anomaly double"), "scores").withColumn("base_failed", too_short_or_repetitive())
    step = F.ceil(F.col("anomaly") * STEPS)
    labelled = scored.where("not base_failed").select(id_col, step.alias("step")).join(known, id_col)
    counts = labelled.groupBy("step").agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad")).orderBy("step").toPandas()
    limit = calibrate(*(counts[c].to_numpy() for c in ("step", "good", "bad")), spare)
    return scored.withColumn("kept", ~F.col("base_failed") & (step <= F.lit(limit)))
