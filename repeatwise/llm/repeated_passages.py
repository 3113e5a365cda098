"""Removal of passages that occurred earlier in the corpus, with full-text indexes over shards of it.

A window is a number of consecutive words. It is sent to a shard by its anchor, the run of few words in it with
the smallest hash, so that equal windows meet. Anchors that occur once in the corpus are left out first: their
windows can't repeat. Every shard indexes the stretches of text it was sent and searches all their windows; one
whose first occurrence is elsewhere is a repeat. Windows of very frequent anchors, which would fill a shard,
are matched by an aggregation over their hashes instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.llm.fm_index import FMIndex
from repeatwise.llm.tables import read, written
from repeatwise.llm.words import Words, grams, slices, split_words

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
#: Words that a shard has on average.
SHARD_WORDS = 1_000_000
#: Documents with an anchor from which on its windows are aggregated.
FREQUENT = 1000
#: Windows searched at a time.
_STRIP = 1 << 16


def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (doc_id, n_words, n_removed, kept) per row of `docs`; kept has the words that are left, joined by a space.

    Words are separated by ASCII white space and compared as they are. A word goes if a window that covers it
    also starts earlier: in a document with a smaller id, or before it in the same one. Documents without an id
    come last. Rows with the same id and text are one document; texts that share an id are ordered by a hash.
    A null text has no words.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    docs = docs.withColumn("doc", F.coalesce("doc_id", "text_hash"))
    anchors = written(docs.select("doc", "text").mapInArrow(_anchors(window_words), "doc long, anchor long, again boolean"), "anchors")
    counts = anchors.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again")).filter("n > 1 or again")
    shared = anchors.select("doc", "anchor").join(counts.select("anchor", (F.col("n") >= FREQUENT).alias("frequent")), "anchor")
    lists = shared.groupBy("doc").agg(F.collect_set(F.struct("anchor", "frequent")).alias("anchors"))
    lists = lists.select("doc", F.col("anchors.anchor").alias("anchors"), F.col("anchors.frequent").alias("frequent"))
    stretches = docs.join(lists, "doc").select("doc_id", "text_hash", "text", "anchors", "frequent")
    stretches = written(stretches.mapInArrow(_stretches(window_words), "doc_id long, text_hash long, start int, route long, words binary"), "stretches")

    rare, frequent = stretches.filter("words is not null"), stretches.filter("words is null").drop("words")
    total = rare.agg(F.sum(F.length("words"))).first()[0] or 0
    shards = rare.repartition(math.ceil(total / 8 / SHARD_WORDS) + 1, "route")
    repeats = shards.mapInArrow(_search(window_words), "doc_id long, text_hash long, start int, windows int")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "start")
    first = frequent.groupBy("route").agg(F.min(place).alias("first"))
    later = frequent.join(first, "route").filter(place > F.col("first")).select("doc_id", "text_hash", "start", F.lit(1).alias("windows"))
    found = repeats.unionByName(later).groupBy(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text")).agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    found = written(found, "repeats")

    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_text"))
    return docs.join(found, same, "left").select("doc_id", "text", "starts", "windows").mapInArrow(_remove(window_words), "doc_id long, n_words long, n_removed long, kept string")


def _slide(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each `width` neighbours, from runs of 1, 2, 4 ... of which two overlap in the end."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[: len(values) - width + size], values[width - size :])


def _anchor_of(words: Words, window_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first words of all windows and the hashes of their anchors; the first words of all anchors and their hashes."""
    width = window_words - ANCHOR_WORDS + 1
    if len(words.hash) < window_words:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    short = grams(words.hash, ANCHOR_WORDS)
    least = _slide(np.minimum, short, width)
    starts = np.arange(len(least))
    inside = starts + window_words <= words.first[1:][words.text_of_word()[: len(least)]]
    # A run of words is an anchor if its hash is the least of some window; then it is the greatest such least one around it.
    edge = np.zeros(width - 1, dtype=np.uint64)
    at = np.flatnonzero(short == _slide(np.maximum, np.concatenate([edge, np.where(inside, least, 0), edge]), width))
    return starts[inside], least[inside].view(np.int64), at, short[at].view(np.int64)


def _anchors(window_words: int):
    """The distinct anchors of each document, and whether one occurs again in it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = split_words(batch.column("text"))
            *_, at, anchor = _anchor_of(words, window_words)
            owner = words.text_of_word()[at]
            order = np.lexsort((anchor, owner))
            anchor, owner = anchor[order], owner[order]
            new = np.ones(len(anchor), dtype=bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
            again = np.diff(np.append(np.flatnonzero(new), len(anchor))) > 1
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(owner[new])), pa.array(anchor[new]), pa.array(again)], ["doc", "anchor", "again"])

    return find


def _stretches(window_words: int):
    """The text of each run of windows with the same shared anchor; for frequent anchors each window's hash instead."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = split_words(batch.column("text"))
            starts, anchor, *_ = _anchor_of(words, window_words)
            owner = words.text_of_word()[starts]
            kind = np.zeros(len(starts), dtype=np.int8)
            bounds = np.searchsorted(owner, np.arange(len(batch) + 1))
            for i, (shared, frequent) in enumerate(zip(batch.column("anchors"), batch.column("frequent"), strict=True)):
                shared, frequent = shared.values.to_numpy(), frequent.values.to_numpy(zero_copy_only=False)
                order = np.argsort(shared)
                own = anchor[bounds[i] : bounds[i + 1]]
                at = np.minimum(np.searchsorted(shared, own, sorter=order), len(shared) - 1)
                kind[bounds[i] : bounds[i + 1]] = np.where(shared[order][at] == own, 1 + frequent[order][at], 0)
            single = np.flatnonzero(kind == 2)
            rare = np.flatnonzero(kind == 1)
            new = np.ones(len(rare), dtype=bool)
            new[1:] = (np.diff(rare) > 1) | (anchor[rare[1:]] != anchor[rare[:-1]]) | (owner[rare[1:]] != owner[rare[:-1]])
            first = rare[new]
            last = rare[np.append(np.flatnonzero(new)[1:], len(rare)) - 1] if len(rare) else first
            rows = np.concatenate([first, single])
            text = owner[rows]
            hashes = grams(words.hash, window_words)[starts[single]].view(np.int64)
            content = [words.hash[a : b + window_words].tobytes() for a, b in zip(starts[first], starts[last], strict=True)] + [None] * len(single)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text)),
                    batch.column("text_hash").take(pa.array(text)),
                    pa.array(starts[rows] - words.first[text], pa.int32()),
                    pa.array(np.concatenate([anchor[first], hashes])),
                    pa.array(content, pa.binary()),
                ],
                ["doc_id", "text_hash", "start", "route", "words"],
            )

    return cut


def _search(window_words: int):
    """Runs of windows in one shard that occur earlier in it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, None) if (batches := list(batches)) else None
        if rows is None or not len(rows):
            return
        doc, text, start = (rows.column(c).fill_null(np.iinfo(np.int64).max if c == "doc_id" else 0).to_numpy() for c in ("doc_id", "text_hash", "start"))
        order = np.lexsort((start, text, doc))
        doc, text, start = doc[order], text[order], start[order]
        new = np.ones(len(order), dtype=bool)  # repeated rows of a document
        new[1:] = (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]) | (start[1:] != start[:-1])
        order, start = order[new], start[new]
        rows = rows.take(pa.array(order)).combine_chunks()
        # Only the first of equal stretches is indexed; every window of the others is a repeat.
        content = rows.column("words").to_pylist()
        first: dict[bytes, int] = {}
        copy = np.array([first.setdefault(x, i) != i for i, x in enumerate(content)])
        yield from _runs(rows.filter(pa.array(copy)), start[copy], np.array([len(x) // 8 for x in content])[copy] - window_words + 1)
        rows, start, content = rows.filter(pa.array(~copy)), start[~copy], [np.frombuffer(x, dtype=np.uint64) for x in first]
        size = np.array([len(x) for x in content])
        # Stretches are parted by a symbol that no window has.
        end = np.cumsum(size + 1)
        symbols = np.zeros(end[-1], dtype=np.int64)
        in_word = np.ones(len(symbols), dtype=bool)
        in_word[end - 1] = False
        symbols[in_word] = np.unique(np.concatenate(content), return_inverse=True)[1] + 1
        index = FMIndex(symbols, window_words)
        windows = size - window_words + 1
        stretch = np.repeat(np.arange(len(size)), windows)
        offset = np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = (end - size - 1)[stretch] + offset
        repeated = np.zeros(len(at), dtype=bool)
        patterns = np.lib.stride_tricks.sliding_window_view(symbols, window_words)
        for i in range(0, len(at), _STRIP):
            own = at[i : i + _STRIP]
            low, high = index.search(patterns[own])
            repeated[i : i + _STRIP] = (high - low > 1) & (index.suffixes[low % len(symbols)] < own)
        stretch, offset = stretch[repeated], offset[repeated]
        run = np.ones(len(stretch), dtype=bool)
        run[1:] = (stretch[1:] != stretch[:-1]) | (np.diff(offset) > 1)
        length = np.diff(np.append(np.flatnonzero(run), len(stretch)))
        yield from _runs(rows.take(pa.array(stretch[run])), (start[stretch] + offset)[run], length)

    return search


def _runs(rows: pa.Table, start: np.ndarray, windows: np.ndarray) -> list[pa.RecordBatch]:
    found = {"doc_id": rows.column("doc_id"), "text_hash": rows.column("text_hash"), "start": pa.array(start, pa.int32()), "windows": pa.array(windows, pa.int32())}
    return pa.table(found).to_batches()


def _remove(window_words: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            n_words, n_removed, kept = [], [], []
            for text, starts, windows in zip(*(batch.column(c) for c in ("text", "starts", "windows")), strict=True):
                words = _split(text.as_py() or "")
                gone = np.zeros(len(words) + 1, dtype=np.int64)
                if starts.is_valid:
                    start = starts.values.to_numpy()
                    np.add.at(gone, start, 1)
                    np.add.at(gone, start + windows.values.to_numpy() + window_words - 1, -1)
                left = np.cumsum(gone)[:-1] == 0
                n_words.append(len(words))
                n_removed.append(int((~left).sum()))
                kept.append(" ".join(words if left.all() else [w for w, stays in zip(words, left, strict=True) if stays]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return remove


def _split(text: str) -> list[str]:
    """The words of a text; `str.split` would also split at white space beyond ASCII."""
    return [w.decode() for w in text.encode().split()]


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every text of `documents` occurred earlier, and a digest of what is left."""
    found = remove_repeated_passages(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
