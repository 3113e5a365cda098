"""Near-duplicate documents, found by an inverted join over the coordinates of MinHash signatures.

A document's set holds its distinct word shingles. Each coordinate of its signature combines a few minima of
the set under random hashes; two documents agree in a coordinate with the probability of their similarity to
the power of that number. Documents are posted under every (coordinate, value). Those that meet under a value
are candidates if enough of their minima agree, and are confirmed on the full sets.

Pairs are compared where they meet and never written: each comparison of two blocks of documents returns for
each document the smallest one that links lead to. Documents with equal sets are one class throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.llm.components import connected_components
from repeatwise.llm.tables import broadcast_if_small, read, written
from repeatwise.llm.words import grams, mix, slices, split_words
from repeatwise.llm.zones import paired_zones, smallest_reached

#: Minima in a coordinate.
MINIMA = 4
#: Most pairs at exactly the least similarity that may be missed: half of them meet under no coordinate, half have too few equal minima.
MISSED = 1e-6
#: Rows in a block of signatures, and in one of full sets.
ZONE_ROWS, SET_ROWS = 2048, 256


def coordinate_count(percent: int) -> int:
    """Coordinates needed so that pairs of `percent` similarity meet but for half of `MISSED`."""
    return math.ceil(math.log(MISSED / 2) / math.log(1 - (percent / 100) ** MINIMA))


def least_equal_minima(percent: int, minima: int) -> int:
    """The most equal minima to ask for so that pairs of `percent` similarity have them but for half of `MISSED`."""
    share, fewer = percent / 100, 0.0
    for equal in range(minima):
        fewer += math.comb(minima, equal) * share**equal * (1 - share) ** (minima - equal)
        if fewer > MISSED / 2:
            return equal
    return minima


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, text_hash, n_shingles, component_id, kept.

    Documents are linked if their sets' intersection is at least `percent` % of their union. `component_id` is
    the smallest id that links lead to. Texts with fewer words than a shingle count as one shingle; texts
    without words, null texts and rows without an id are linked with nothing (`component_id` is their own id).
    A-Z equal a-z. Texts that share an id are documents of their own: `kept` holds for the smallest id and
    text_hash of a group.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    count = coordinate_count(percent)
    signed = written(docs.mapInArrow(_signer(shingle_words, count), "doc_id long, text_hash long, n_shingles long, digest binary, coordinates array<long>, minima binary"), "signatures")
    linkable = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = written(
        linkable.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("least"), F.first("coordinates").alias("coordinates"), F.first("minima").alias("minima"))
        .withColumn("id", F.monotonically_increasing_id()),
        "classes",
    )
    postings = classes.select("id", "minima", F.posexplode("coordinates").alias("coordinate", "value"))
    met = paired_zones(postings, ["coordinate", "value"], "id", ZONE_ROWS).repartition("coordinate", "value", "low", "high").sortWithinPartitions("coordinate", "value", "low", "high")
    alike = written(met.mapInArrow(_alike(least_equal_minima(percent, count * MINIMA)), "id long, least long"), "alike")
    families = written(connected_components(alike), "families")

    members = written(classes.join(families, "id").select("id", "least.doc_id", "least.text_hash"), "members")
    sets = docs.join(broadcast_if_small(members), ["doc_id", "text_hash"]).select("id", "text").mapInArrow(_sets(shingle_words), "id long, shingles array<long>")
    compared = paired_zones(sets.join(families, "id"), ["component"], "id", SET_ROWS).groupBy("component", "low", "high")
    links = written(compared.applyInArrow(_confirm(percent), "a long, b long"), "links")

    grouped = classes.select("id", "digest", "least").join(connected_components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    first = grouped.groupBy("component").agg(F.min("least").alias("first"))
    found = linkable.select("doc_id", "text_hash", "n_shingles", "digest").join(grouped.join(first, "component").select("digest", "first"), "digest")
    alone = signed.filter("n_shingles = 0 or doc_id is null")
    return found.select(
        "doc_id", "text_hash", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.struct("doc_id", "text_hash") == F.col("first")).alias("kept")
    ).unionByName(alone.select("doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept")))


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text in ascending order; those of text i start at offset i."""
    words = split_words(texts, fold_case=True)
    count = words.count()
    shingles, owner = grams(words.hash, shingle_words), words.text_of_word()
    whole = np.arange(len(shingles)) + shingle_words <= words.first[1:][owner[: len(shingles)]]
    shingles, owner = shingles[whole], owner[: len(shingles)][whole]
    short = np.flatnonzero((count > 0) & (count < shingle_words))
    rest = [mix(grams(words.hash[words.first[i] : words.first[i + 1]], int(count[i])) + np.uint64(count[i])) for i in short]
    shingles, owner = np.concatenate([shingles, *rest]), np.concatenate([owner, short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _signer(shingle_words: int, count: int):
    """Signatures of a partition's documents."""
    seeds = mix(np.arange(1, 2 * count * MINIMA + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(2, -1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            shingles, offsets = _shingle_sets(batch.column("text"), shingle_words)
            size = np.diff(offsets)
            full = np.flatnonzero(size)
            minima = np.zeros((len(batch), count * MINIMA), dtype=np.uint64)
            digest = np.zeros((len(batch), 2), dtype=np.uint64)
            if len(full):
                at = offsets[:-1][full]
                for i, (factor, shift) in enumerate(seeds.T):
                    minima[full, i] = np.minimum.reduceat((shingles ^ shift) * (factor | np.uint64(1)), at)
                digest[full, 0] = np.add.reduceat(mix(shingles), at)
                digest[full, 1] = np.add.reduceat(mix(shingles ^ seeds[0, 0]), at)
            minima = mix(minima)
            coordinates = minima[:, ::MINIMA].copy()
            for i in range(1, MINIMA):
                coordinates = mix(coordinates * np.uint64(0x9E3779B97F4A7C15) + minima[:, i::MINIMA])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(size, pa.int64()),
                    pa.array([row.tobytes() for row in digest], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * count, pa.int32()), pa.array(coordinates.ravel().view(np.int64))),
                    pa.array([row.tobytes() for row in minima.astype(np.uint8)], pa.binary()),
                ],
                ["doc_id", "text_hash", "n_shingles", "digest", "coordinates", "minima"],
            )

    return sign


def _alike(least_equal: int):
    """Compares the rows of each group of a sorted partition: every row with the next one, the one after it and so on."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            parts = [x for x in (rest, batch) if x is not None and len(x)]
            if not parts:
                continue
            table = pa.Table.from_batches(parts).combine_chunks()
            keys = np.column_stack([table.column(c).to_numpy() for c in ("coordinate", "value", "low", "high")])
            group = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(axis=1))])
            whole = len(group) if batch is None else int(np.searchsorted(group, group[-1]))
            rest = table.slice(whole).to_batches()[0] if whole < len(group) else None
            if not whole:
                continue
            group, keys, ids, zone = group[:whole], keys[:whole], table.column("id").to_numpy()[:whole], table.column("zone").to_numpy()[:whole]
            minima = np.frombuffer(b"".join(table.column("minima").slice(0, whole).to_pylist()), dtype=np.uint8).reshape(whole, -1)
            a, b = [], []
            rows, lag = np.arange(whole), 1
            while len(rows := rows[rows + lag < whole]) and len(rows := rows[group[rows] == group[rows + lag]]):
                pair = rows[(zone[rows] != zone[rows + lag]) | (keys[rows, 2] == keys[rows, 3])]
                near = pair[(minima[pair] == minima[pair + lag]).sum(axis=1) >= least_equal]
                a.append(near)
                b.append(near + lag)
                lag += 1
            if a:
                a, b = np.concatenate(a), np.concatenate(b)
                rows = np.arange(whole)
                least = smallest_reached(rows, a, b)
                some = least < rows
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[least[some]])], ["id", "least"])

    return compare


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _sets(shingle_words: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            shingles, offsets = _shingle_sets(batch.column("text"), shingle_words)
            found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), found], ["id", "shingles"])

    return collect


def _confirm(percent: int):
    """Compares the full sets of two zones: for each linked row the smallest id that links lead to."""

    def confirm(table: pa.Table) -> pa.Table:
        ids, zone = table.column("id").to_numpy(), table.column("zone").to_numpy()
        inner = table.column("low")[0].as_py() == table.column("high")[0].as_py()
        sets = table.column("shingles").combine_chunks()
        size = sets.value_lengths().to_numpy()
        start = np.cumsum(size) - size
        number = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
        a, b = [], []
        for i in range(len(ids)) if inner else np.flatnonzero(zone == zone.min()):
            held = np.zeros(number.max() + 1, dtype=np.int32)
            held[number[start[i] : start[i] + size[i]]] = 1
            both = np.add.reduceat(held[number], start)
            linked = 100 * both >= percent * (size + size[i] - both)
            linked[i] = False
            b.append(np.flatnonzero(linked if inner else linked & (zone != zone[i])))
            a.append(np.full(len(b[-1]), i))
        least = smallest_reached(ids, np.concatenate(a), np.concatenate(b)) if a else ids
        return pa.table({"a": ids[least < ids], "b": least[least < ids]})

    return confirm


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates in `documents`: at least 85 % of three-word shingles shared."""
    return near_duplicates(read(spark, folder, "documents"), shingle_words=3, percent=85).drop("text_hash")
