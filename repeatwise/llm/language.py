"""Language identification with averaged embeddings of hashed subwords and a linear softmax.

The subwords of a text are its runs of 2 and 4 bytes, with A-Z read as a-z. Their embeddings are averaged and
classified by a linear softmax. Both are trained together by stochastic gradient descent on a bounded sample of
labelled documents. Part of the sample calibrates the scores and the score below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.llm.tables import broadcast_if_small, free_name, read, written
from repeatwise.llm.words import slices, text_bytes

#: Labelled documents that a model is trained on at most.
TRAINING_ROWS = 3000
BUCKETS = 1 << 13
DIMENSIONS = 16
EPOCHS = 12
#: Texts are rejected below this share of the score that all but one in a thousand well-classified texts reach.
REJECTION = 0.6
#: Label of texts without any letter.
UNDETERMINED = "und"

_SIZES = (2, 4)
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def _buckets(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the run of `size` bytes from each byte on."""
    code = np.zeros(max(0, len(data) - size + 1), dtype=np.uint32)
    for i in range(size):
        code = code * np.uint32(257) + data[i : i + len(code)]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _totals(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text the sum of its subwords' rows of `table`, and their number."""
    offsets, raw = text_bytes(texts)
    sums, counts = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts))
    for size in _SIZES:
        counts += np.maximum(np.diff(offsets) - size + 1, 0)
    step = 1 << 19
    for low in range(0, len(raw), step):
        first, last = np.searchsorted(offsets, low, side="right") - 1, np.searchsorted(offsets, min(low + step, len(raw)))
        data = _FOLD[raw[low : low + step + max(_SIZES) - 1]]
        for size in _SIZES:
            rows = _buckets(data, size)[:step]
            for i in range(first, last):
                a, b = max(offsets[i] - low, 0), min(offsets[i + 1] - low - size + 1, step)
                if a < b:
                    sums[i] += np.bincount(rows[a:b], minlength=BUCKETS) @ table if b - a > BUCKETS else table[rows[a:b]].sum(axis=0)
    return sums, counts


@dataclass
class LanguageModel:
    """`logits` has the embedding of every bucket times the softmax weights: averaging is linear, so both fold into one table."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    scale: float
    least_score: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the likeliest language of each text and its calibrated probability."""
        sums, counts = _totals(texts, self.logits)
        chance = _softmax(self.scale * (sums / np.maximum(counts, 1)[:, None] + self.bias))
        return chance.argmax(axis=1), chance.max(axis=1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _subword_counts(text: np.ndarray) -> np.ndarray:
    """How often each bucket occurs in the bytes of a text."""
    counts, step = np.zeros(BUCKETS, dtype=np.int64), 1 << 19
    for low in range(0, len(text), step):
        data = _FOLD[text[low : low + step + max(_SIZES) - 1]]
        for size in _SIZES:
            counts += np.bincount(_buckets(data, size)[:step], minlength=BUCKETS)
    return counts


def _subword_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each text by its buckets and their shares of its subwords, which are few however long it is."""
    for batch in (part for whole in batches for part in slices(whole)):
        offsets, raw = text_bytes(batch.column("text"))
        counts = [_subword_counts(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        some = [np.flatnonzero(c) for c in counts]
        shares = [(c[i] / max(1, c.sum())).astype(np.float32) for c, i in zip(counts, some, strict=True)]
        columns = [batch.column("hash"), batch.column("lang"), pa.array(some, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]
        yield pa.RecordBatch.from_arrays(columns, ["hash", "lang", "buckets", "shares"])


def train_language_model(share: np.ndarray, languages: list[str], seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on labelled texts, given as shares of buckets; every fifth text only calibrates.

    With one language, every text is in it.
    """
    names = sorted(set(languages))
    label = np.searchsorted(names, languages)
    rng = np.random.default_rng(seed)
    held = np.arange(len(share)) % 5 == 4
    train = np.flatnonzero(~held)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weight, bias = rng.normal(0, 0.1, (DIMENSIONS, len(names))).astype(np.float32), np.zeros(len(names), dtype=np.float32)
    for epoch in range(EPOCHS):
        # An average changes little with each of its thousands of subwords, so embeddings learn faster than weights.
        rate = 1 - epoch / EPOCHS
        for batch in np.array_split(rng.permutation(train), max(1, len(train) // 16)):
            hidden = share[batch] @ embedding
            error = _softmax(hidden @ weight + bias)
            error[np.arange(len(batch)), label[batch]] -= 1
            error /= len(batch)
            back = error @ weight.T
            weight -= rate * hidden.T @ error
            bias -= 0.1 * rate * error.sum(axis=0)
            embedding -= 100 * rate * share[batch].T @ back
    logits = embedding @ weight
    check = np.flatnonzero(held) if held.any() else train
    raw_scores = share[check] @ logits + bias
    likelihood = lambda scale: np.log(_softmax(scale * raw_scores)[np.arange(len(check)), label[check]] + 1e-12).mean()
    scale = max((0.25, 0.5, 1.0, 2.0, 4.0), key=likelihood)
    scores = _softmax(scale * raw_scores)
    right = scores.max(axis=1)[scores.argmax(axis=1) == label[check]]
    return LanguageModel(names, logits, bias, scale, REJECTION * float(np.quantile(right, 0.001)) if len(right) else 0.0)


def training_sample(labelled: DataFrame, text: str, language: str, rows: int) -> DataFrame:
    """At most `rows` distinct labelled texts (text, lang), drawn by a hash of the text; every language has the same number or all it has."""
    labelled = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang"), F.xxhash64(text).alias("hash")).filter(
        F.col("lang").isNotNull() & has_letter(F.col("text"))
    )
    texts = written(labelled.select("lang", "hash").distinct(), "labelled")
    sizes = written(texts.groupBy("lang").agg(F.count("*").alias("texts")), "languages")
    each = _equal_share([r["texts"] for r in sizes.orderBy("texts").limit(rows).collect()], rows)
    # Texts of a language lie evenly between 0 and 1; so do those below its share, once divided by it.
    place = (F.col("hash") / F.lit(2.0**64) + 0.5) / F.least(F.lit(each) / F.col("texts"), F.lit(1.0))
    drawn = texts.join(broadcast_if_small(sizes), "lang").withColumn("place", place).filter("place <= 1")
    # Chosen without their texts, which may be long.
    drawn = written(drawn.orderBy("place", "lang").limit(rows).select("lang", "hash"), "drawn")
    return labelled.join(broadcast_if_small(drawn), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("text", "lang")


def _equal_share(sizes: list[int], rows: int) -> float:
    """The most to take of each group so that `rows` are taken in all; groups with fewer give what they have. `sizes` ascend."""
    for i, size in enumerate(sizes):
        if size * (len(sizes) - i) >= rows:
            return rows / (len(sizes) - i)
        rows -= size
    return float(max(sizes, default=0))


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang", rows: int = TRAINING_ROWS) -> LanguageModel:
    """A model from at most `rows` labelled texts, however long; only their shares of subwords reach the driver."""
    drawn = training_sample(labelled, text, language, rows).select("text", "lang", F.xxhash64("text").alias("hash"))
    found = drawn.mapInArrow(_subword_shares, "hash long, lang string, buckets array<int>, shares array<float>").toArrow().sort_by([("hash", "ascending"), ("lang", "ascending")])
    if not len(found):
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1)), np.zeros(1), 1.0, 0.0)
    found = found.combine_chunks()
    flat = lambda name: found.column(name).combine_chunks().flatten().to_numpy()
    owner = np.repeat(np.arange(len(found)), pa.compute.list_value_length(found.column("buckets")).to_numpy())
    order = np.random.default_rng(1).permutation(len(found))
    share = np.zeros((len(found), BUCKETS), dtype=np.float32)
    share[np.argsort(order)[owner], flat("buckets")] = flat("shares")
    return train_language_model(share, [found.column("lang")[int(i)].as_py() for i in order])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of `docs` with a new last column: a struct of name, score and accepted.

    Null texts and texts without a letter get the name `und` and the score 0 and are not accepted; nor are
    texts whose score is below the model's least. The column is named `language`, with underscores appended where
    `docs` has that name already.
    """
    name = free_name(docs, "language")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of BUCKETS rows, whatever the data

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in (part for whole in batches for part in slices(whole, text)):
            best, score = model.predict(batch.column(text))
            found = pa.StructArray.from_arrays([pa.array(model.languages).take(pa.array(best)).cast(pa.string()), pa.array(score)], ["name", "score"])
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])

    found = docs.mapInArrow(predict, docs.withColumn(name, F.lit(None).cast("struct<name: string, score: double>")).schema)
    known = has_letter(F.col(text))
    score = F.when(known, F.least(F.col(name)["score"], F.lit(1.0))).otherwise(0.0)
    return found.withColumn(
        name,
        F.struct(
            F.when(known, F.col(name)["name"]).otherwise(UNDETERMINED).alias("name"), score.alias("score"), (known & (score >= model.least_score)).alias("accepted")
        ),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text of `documents`, by a model that learns from four fifths of the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_language_model(docs.filter(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), F.col("language.score").alias("score"))
