"""Toxicity scores that see through disguised spelling.

Writers hide words as ``1d10t``, ``i d i o t`` or ``idiooot``. Such spans are taken
as a noisy channel: every symbol may stand for itself or for the letters it
resembles, repeated letters for one or two, spaced letters for a word. A Viterbi
search picks the spelling that is likeliest under a character trigram model
counted over the whole corpus. Plain words have one reading and are kept.

The restored text is then scored. Strings of five to eight characters carry the
evidence that labelled documents give for them, apart for strings that a text
repeats: what clean texts hold now and then may mark a toxic one by its number. A logistic regression weighs a
text's strongest place, so a long text is not excused by its length, with all its
evidence against that length. It is fitted on evidence from which each document's
own label was taken out, as if the document had not been seen.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profilekit.llm.text import small_batches, utf8_buffer
from profilekit.llm.tokens import LETTER
from profilekit.session import run_dir

# Letters that each symbol resembles.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
SYMBOL = "".join(map(re.escape, LOOKALIKES))
# Words with such symbols beside letters, spaced single letters, and letters three times or more.
DISGUISED = re.compile(
    rf"(?<![^\W\d_])(?:[^\W_][ .*_-]){{2,}}[^\W_](?![^\W_])"
    rf"|(?<![^\W\d_])[^\W\d_]*(?:[^\W\d_][{SYMBOL}]|[{SYMBOL}][^\W\d_]|([^\W\d_])\1\1)[^\W_{SYMBOL}]*(?:[{SYMBOL}]+[^\W_]+)*"
)

DIGIT = np.isin(np.arange(256), [*b"0123456789"])

# Texts that a task works on at once, in bytes: scoring needs some fifty times their size beside them.
AT_ONCE = 500_000
# Longer disguised spans are restored each time they occur, so that a worker remembers little.
LONGEST_REMEMBERED = 64

# The character model: a-z, any other letter or sign, and the word border.
SIZE, OTHER, BORDER = 28, 26, 27
GRAMS = (5, 6, 8)
BUCKETS = 1 << 23
# A string counts apart when a text holds it once, twice, four times and eight times.
LEVELS = 4

# Labelled documents that the classifier is fitted on, at most.
SAMPLE_ROWS = 20_000
# Documents' worth of doubt about the evidence of a rare string.
DOUBT = 2.0
# A string counts if toxic texts have it this many times as often as clean ones.
TELLING = 12
# The score from which a text is predicted toxic.
TOXIC = 0.5


def _codes(data: np.ndarray) -> np.ndarray:
    table = np.full(256, OTHER, np.int32)
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(26)
    table[[*b" \t\r\n\v\f.,;:!?\"'()[]-_/*"]] = BORDER
    return table[data]


def trigram_costs(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """-log P(third | first two) over every text of the corpus, as a 28 x 28 x 28 table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE**3, np.int64)
        for batch in small_batches(batches, 0, AT_ONCE):
            code = _codes(utf8_buffer(batch.column(0))[1])
            if len(code) > 2:
                total += np.bincount((code[:-2] * SIZE + code[1:-1]) * SIZE + code[2:], minlength=SIZE**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "gram long, n long")
    counts = np.zeros(SIZE**3)
    for row in counted.groupBy("gram").agg(F.sum("n").alias("n")).collect():  # 21,952 rows at most
        counts[row["gram"]] = row["n"]
    counts = counts.reshape(SIZE, SIZE, SIZE)
    pairs, single = counts.sum(0), counts.sum((0, 1))
    single = (single + 1) / (single + 1).sum()
    pairs = (pairs + 5 * single) / (pairs.sum(1, keepdims=True) + 5)
    return -np.log((counts + 5 * pairs[None]) / (counts.sum(2, keepdims=True) + 5)).astype(np.float32)


def _spaced(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Where three single letters or digits begin that stand one sign apart, at least all such places."""
    first = np.flatnonzero((data & 0xC0) != 0x80)  # of each character
    sign = np.append(data[first], np.uint8(32))
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    begins = begins[np.append(first, len(data))]
    plain, gap = LETTER[sign], np.isin(np.arange(256), [*b" .*_-"])[sign]
    word = plain | DIGIT[sign] | (sign >= 128)
    if len(sign) < 6:
        return first[:0]
    found = word[:-5] & gap[1:-4] & word[2:-3] & gap[3:-2] & word[4:-1]
    found &= ~(plain | DIGIT[sign])[5:] | begins[5:]
    found[1:] &= ~plain[:-6] | begins[1:-5]
    return first[:-4][found]


class Restorer:
    """Replaces disguised spans by their likeliest spelling."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs.tolist()
        self.remembered = functools.lru_cache(100_000)(self._decode)

    def decode(self, span: str) -> str:
        return self.remembered(span) if len(span) <= LONGEST_REMEMBERED else self._decode(span)

    def _decode(self, span: str) -> str:
        letters = [span[::2]] if re.fullmatch(r"(?:\w[ .*_-])+\w", span) else [span]
        # Each place of the lattice: the readings (text, cost) of one symbol or one run of a letter.
        lattice = []
        for run in re.finditer(r"(.)\1*", letters[0], re.S):
            sign, times = run[1], len(run[0])
            readings = [(sign * min(times, 2), 0.5 if times > 2 else 0.0)]
            if times > 1:
                readings.append((sign, 0.5))
            for letter in LOOKALIKES.get(sign, ""):
                readings += [(letter, 0.5), *([(letter * 2, 1.0)] if times > 1 else [])]
            lattice.append(readings)
        # For each last pair of letters the lowest cost, and its readings from the last to the first.
        best: dict[tuple[int, int], tuple[float, tuple]] = {(BORDER, BORDER): (0.0, ())}
        for readings in [*lattice, [(" ", 0.0)]]:
            after: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (cost, path) in best.items():
                for reading, price in readings:
                    x, y, total = a, b, cost + price
                    for sign in reading:
                        z = ord(sign) - 97 if "a" <= sign <= "z" else BORDER if sign == " " else OTHER
                        total += self.costs[x][y][z]
                        x, y = y, z
                    if total < after.get((x, y), (math.inf,))[0]:
                        after[x, y] = total, (reading, path)
            best = after
        path, spelling = min(best.values(), key=lambda found: found[0])[1], []
        while path:
            reading, path = path
            spelling.append(reading)
        return "".join(reversed(spelling)).rstrip(" ")

    def restore(self, text: str) -> str:
        return DISGUISED.sub(lambda m: self.decode(m[0]), text)

    def column(self, texts: pa.Array) -> pa.Array:
        """Lower-cased texts, with spans restored in those that have any."""
        texts = pc.utf8_lower(texts.fill_null(""))
        offsets, data = utf8_buffer(texts)
        if len(data) < 3:
            return texts
        letter = LETTER[data] | (data >= 128)
        symbol = np.isin(np.arange(256), [*SYMBOL.encode()])[data]
        odd = np.zeros(len(data), bool)
        odd[1:] = letter[1:] & symbol[:-1] | letter[:-1] & symbol[1:]
        odd[2:] |= letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2])
        odd[_spaced(offsets, data)] = True
        rows = np.unique(np.searchsorted(offsets, np.flatnonzero(odd), "right") - 1)
        if not len(rows):
            return texts
        changed = pa.array([self.restore(t) for t in texts.take(pa.array(rows)).to_pylist()], texts.type)
        mask = np.zeros(len(texts), bool)
        mask[rows] = True
        return pc.replace_with_mask(texts, pa.array(mask), changed)


def _buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, the bucket of the string that starts at each byte; shorter at the end."""
    table = np.arange(256, dtype=np.uint32)
    table[[*b"\t\r\n\v\f.,;:!?\"'()[]-_/*"]] = 32
    data = table[data]
    value = np.zeros(len(data), np.uint32)
    for n in range(max(GRAMS)):
        value = value * np.uint32(0x01000193)
        value[: max(0, len(data) - n)] += data[n:] + np.uint32(1)
        if n + 1 in GRAMS:
            mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            yield (mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32)


def _evidence(toxic: np.ndarray, clean: np.ndarray, rate: float) -> np.ndarray:
    """Log odds that a string adds to those of any document; none if it speaks for a clean one."""
    odds = np.log((toxic + DOUBT * rate) / (clean + DOUBT * (1 - rate))) - math.log(rate / (1 - rate))
    return np.maximum(odds, 0).astype(np.float32)


def _at_level(bucket: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    """Where the evidence of a string lies that a text holds at least 2^level times."""
    return (bucket + level * 0x2F0B4D) & (BUCKETS - 1)


def _features(texts: pa.Array, strings: np.ndarray, weights: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """Per text: the highest mean evidence of the strings that start at one place, all evidence, and the length."""
    offsets, data = utf8_buffer(texts)
    found = np.zeros((len(texts), 3))
    if not len(data):
        return found
    at = np.zeros(len(data), np.float32)
    for n, bucket in zip(GRAMS, _buckets(data)):
        place = np.flatnonzero(telling[bucket])
        row = np.searchsorted(offsets, place, "right") - 1
        inside = place + n <= offsets[row + 1]  # strings that run into the next text do not count
        place, row = place[inside], row[inside]
        _, string, times = np.unique(row * BUCKETS + bucket[place], return_inverse=True, return_counts=True)
        level = np.minimum(np.log2(times).astype(np.int64), LEVELS - 1)[string]
        wanted = _at_level(bucket[place], level)
        entry = np.minimum(np.searchsorted(strings, wanted), len(strings) - 1)
        at[place] += np.where(strings[entry] == wanted, weights[entry], np.float32(0)) / np.float32(len(GRAMS))
    some = np.flatnonzero(np.diff(offsets))
    found[some, 0] = np.maximum.reduceat(at, offsets[some])
    found[some, 1] = np.log1p(np.add.reduceat(at, offsets[some], dtype=np.float64))
    found[:, 2] = np.log1p(np.diff(offsets))
    return found


class Model:
    """What scoring needs: the character model, strings with evidence, and the curve."""

    def __init__(self, costs: np.ndarray, rate: float, buckets: np.ndarray, toxic: np.ndarray, clean: np.ndarray):
        self.costs, self.rate = costs, rate
        order = np.argsort(buckets)
        self.buckets, self.toxic, self.clean = buckets[order], toxic[order], clean[order]
        self.slopes, self.shift = np.zeros(3), math.log(rate / (1 - rate))

    def weights(self, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places of evidence in ascending order, and how much lies there; ``without`` takes out one document of that label."""
        toxic, clean = self.toxic - (without == 1), self.clean - (without == 0)
        return self.buckets, _evidence(np.maximum(toxic, 0), np.maximum(clean, 0), self.rate)

    def telling(self) -> np.ndarray:
        """Which buckets have evidence at any level."""
        found = np.zeros(BUCKETS, bool)
        for level in range(LEVELS):
            found[_at_level(self.buckets, -level)] = True
        return found

    def fit_curve(self, features: np.ndarray, label: np.ndarray) -> None:
        """Logistic regression: Newton steps, halved until the loss falls."""
        middle, scale = features.mean(0), np.maximum(features.std(0), 1e-6)
        x = np.column_stack([(features - middle) / scale, np.ones(len(features))])
        ridge = np.array([0.05, 0.05, 0.05, 1e-6])

        def loss(w: np.ndarray) -> float:
            return float(np.logaddexp(0, x @ w * (1 - 2 * label)).sum() + (ridge * w * w).sum() / 2)

        w = np.array([0.0, 0.0, 0.0, self.shift])
        for _ in range(100):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - label) + ridge * w)
            while loss(w - step) > loss(w) and abs(step).max() > 1e-9:
                step = step / 2
            w = w - step
            if abs(step).max() < 1e-6:
                break
        self.slopes = w[:3] / scale
        self.shift = float(w[3] - middle @ self.slopes)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.slopes + self.shift, -30, 30)))


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id; the classifier never sees their labels."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, *, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Fit on at most ``sample_rows`` labelled documents that are not held out; None without both labels."""
    spark = docs.sparkSession
    folder = run_dir(spark, "toxicity")
    costs = trigram_costs(docs)
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(costs)
        for batch in small_batches(batches, 1, AT_ONCE):
            yield pa.RecordBatch.from_arrays([batch.column(0), restorer.column(batch.column(1))], ["toxic", "text"])

    picked = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    picked.select(F.col("toxic").cast("int"), "text").mapInArrow(restore, "toxic int, text string").write.parquet(folder)
    sample = spark.read.parquet(folder)
    seen = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(seen) < 2:
        return None
    rate = seen[1] / (seen[0] + seen[1])

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int32)
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                for n, bucket in zip(GRAMS, _buckets(data)):
                    string, times = np.unique(bucket[: max(0, len(data) - n + 1)], return_counts=True)
                    for level in range(LEVELS):
                        counts[label, _at_level(string[times >= 1 << level], level)] += 1
        for at in range(0, BUCKETS, 1 << 18):
            part = at + np.flatnonzero(counts[:, at : at + (1 << 18)].any(0))
            yield pa.RecordBatch.from_arrays([pa.array(part), *map(pa.array, counts[:, part])], ["bucket", "clean", "toxic"])

    # A task gives a bucket once, so adding up before the shuffle would only fill memory.
    counted = sample.mapInArrow(presence, "bucket long, clean int, toxic int").repartition("bucket")
    counted = counted.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # Only strings that speak for a toxic text; at most BUCKETS, in practice some thousands.
    telling = counted.filter((F.col("toxic") > 1) & (F.col("toxic") * (1 - rate) > TELLING * rate * F.col("clean"))).toPandas()
    model = Model(costs, rate, *(telling[c].to_numpy(np.int64) for c in ("bucket", "toxic", "clean")))

    names = ["strongest", "sum", "length"]

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, telling = [model.weights(without=label) for label in (0, 1)], model.telling()
        for batch in small_batches(batches, 1, AT_ONCE):
            label = batch.column(0).to_numpy()
            features = np.where(label[:, None] == 1, *(_features(batch.column(1), *tables[x], telling) for x in (1, 0)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, features.T.copy())], ["toxic", *names])

    points = sample.mapInArrow(unseen, "toxic int, strongest double, sum double, length double").toPandas()  # of sampled rows only
    model.fit_curve(points[names].to_numpy(np.float64), points["toxic"].to_numpy(np.float64))
    return model


def _scored(model: Model | None, batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Small slices of the batches, with scores of their texts; what a task needs for them is set up once."""
    if model:
        restorer, weights, telling = Restorer(model.costs), model.weights(), model.telling()
    for batch in small_batches(batches, column, AT_ONCE):
        if model:
            yield batch, model.score(_features(restorer.column(batch.column(column)), *weights, telling))
        else:
            yield batch, np.zeros(len(batch))


def score_toxicity(docs: DataFrame, labels: DataFrame, *, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, from its whole text alone.

    ``labels`` holds ``doc_id, toxic``. Null texts are empty. Without labels of both
    kinds nothing can be learnt and every score is 0. Repeated rows score alike. An
    empty table gives an empty result.
    """
    model = train(docs, labels, sample_rows=sample_rows)
    narrow = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, score in _scored(model, batches, 2):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(score), pa.array((score >= TOXIC).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double, predicted int")


def drop_toxic(docs: DataFrame, labels: DataFrame, *, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that are not predicted toxic, all columns unchanged.

    Every row is judged by its own text, whatever other rows share its id or lack one.
    """
    model = train(docs, labels, sample_rows=sample_rows)
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, score in _scored(model, batches, text):
            yield batch.filter(pa.array(score < TOXIC))

    return docs.mapInArrow(keep, docs.schema)
