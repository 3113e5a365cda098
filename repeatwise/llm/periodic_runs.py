"""Periodic runs of words, such as a sentence that a crawler or a model repeats over and over, and texts without them.

A run is a stretch of words that repeats a block of `period` words, its smallest period, `LEAST_PERIODS` times or
more, and that no neighbouring word continues. Every word of a run occurs as often as the block. So words that occur
more rarely cut a text into segments; in a shorter segment more words are too rare, and it is cut again until nothing
changes. Most texts leave nothing. The segments that are left are scanned for the lags at which they repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repeatwise.llm.tables import free_name
from repeatwise.llm.words import Words, slices, split_words

#: Fewest repetitions of the block, and fewest words of a run. The scan needs three repetitions at least.
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Rounds of cutting. A segment that could still be cut then is scanned as it is, with the same result.
ROUNDS = 64

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Runs(NamedTuple):
    """Runs in the words of several texts; `start` counts over all of them."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _starts(at: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """True for each position that doesn't follow the one before it in the same segment."""
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (owner[1:] != owner[:-1])
    return new


def frequent_segments(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Positions of the words that a run could hold: each occurs `LEAST_PERIODS` times between the nearest words that don't."""
    at, owner, stable = np.arange(len(word)), text, []
    for _ in range(ROUNDS):
        if not len(at):
            break
        same = pd.factorize(owner * (word.max() + 1) + word[at])[0]
        rare = np.bincount(same)[same] < LEAST_PERIODS
        cut = np.zeros(owner[-1] + 1, dtype=bool)
        cut[owner[rare]] = True
        stable.append(at[~cut[owner]])
        left = cut[owner] & ~rare
        at, owner = at[left], owner[left]
        owner = np.cumsum(_starts(at, owner)) - 1
        enough = np.bincount(owner)[owner] >= LEAST_WORDS if len(at) else np.zeros(0, dtype=bool)
        at, owner = at[enough], owner[enough]
    return np.sort(np.concatenate([*stable, at]))


def find_runs(word: np.ndarray, text: np.ndarray) -> Runs:
    """All runs, by start and period, of texts given as a number for each word and the ascending number of its text.

    Inside a run, a window of at least `period` words next occurs exactly `period` words later. So windows of 1, 2, 4,
    8, ... words are numbered, equal ones alike, and those of k words show the runs with a period above k / 2 and up
    to k: neighbouring windows that all next occur at that same lag.
    """
    at = frequent_segments(word, text)
    segment = np.cumsum(_starts(at, text[at])) - 1
    found = [(np.zeros(0, dtype=np.int64),) * 3]
    window = pd.factorize(segment * (word.max() + 1) + word[at])[0] if len(at) else at
    k = 1
    while len(at):
        fits = np.bincount(segment)[segment] >= max(LEAST_WORDS, LEAST_PERIODS * (k // 2 + 1))
        at, segment, window = at[fits], segment[fits], window[fits]
        if not len(at):
            break
        new = np.flatnonzero(np.diff(segment, prepend=-1))
        end = np.repeat(np.append(new[1:], len(at)), np.diff(np.append(new, len(at))))
        place = np.arange(len(at))
        whole = place[end - place >= k]
        order = whole[np.argsort(window[whole], kind="stable")]
        equal = window[order[1:]] == window[order[:-1]]
        lag = np.zeros(len(at) + 1, dtype=np.int64)
        lag[order[:-1][equal]] = np.diff(order)[equal]
        lag[(lag <= k // 2) | (lag > k)] = 0
        edge = np.flatnonzero(np.diff(lag, prepend=0))
        period = lag[edge]
        length = np.diff(np.append(edge, len(at))) - 1 + k + period
        runs = (period > 0) & (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period))
        found.append((at[edge[runs]], length[runs], period[runs]))
        both = place[end - place >= 2 * k]
        window, single = np.full(len(at), -1), window
        window[both] = pd.factorize(single[both] * len(word) + single[both + k])[0]
        k *= 2
    start, length, period = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def _collapsed(words: Words, runs: Runs) -> pa.Array:
    """The texts with the first block of every run only, their words joined by one space."""
    gone = np.zeros(len(words.start) + 1, dtype=np.int64)
    np.add.at(gone, runs.start + runs.period, 1)
    np.add.at(gone, runs.start + runs.length, -1)
    kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
    size = words.end[kept] - words.start[kept] + 1
    end = np.cumsum(size)
    data = np.append(words.data, np.uint8(0))[np.arange(size.sum()) + np.repeat(words.start[kept] - end + size, size)]
    data[end - 1] = 0x20
    # The space after the last word of each text goes.
    last = np.searchsorted(kept, words.first)
    some = last[1:] > last[:-1]
    offsets = np.concatenate([[0], end])[last] - np.concatenate([[0], np.cumsum(some)])
    data = np.delete(data, end[last[1:][some] - 1] - 1)
    return pa.LargeStringArray.from_buffers(len(some), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` with two new last columns: the runs of each whole text, and the text with each run collapsed.

    `runs` has start (number of the first word, from 0), length and period in words, by start and period; runs may
    overlap. `collapsed` keeps a word unless some run holds it after its first block, and has one space between words.
    Words are parted by ASCII white space and told apart by a 64-bit hash. A null or empty text has no runs and an
    empty collapsed text. The names get underscores appended where `docs` has them already.
    """
    names = [free_name(docs, "runs"), free_name(docs, "collapsed")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            words = split_words(batch.column(text))
            runs = find_runs(pd.factorize(words.hash)[0], words.text_of_word())
            first = np.searchsorted(runs.start, words.first)
            start = runs.start - np.repeat(words.first[:-1], np.diff(first))
            items = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, runs.length, runs.period)], ["start", "length", "period"])
            added = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), items), _collapsed(words, runs).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *names])

    schema = docs.withColumns({names[0]: F.lit(None).cast(RUNS), names[1]: F.lit(None).cast("string")}).schema
    return docs.mapInArrow(search, schema)


def run_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, the number of runs, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the smaller period. Without runs, start, length,
    period and exponent_milli (thousandths of length by period, cut off) are null.
    """
    found = periodic_runs(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", longest.alias("longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length"),
        (-F.col("longest.col3")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.col3")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
