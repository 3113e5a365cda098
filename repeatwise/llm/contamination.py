"""Benchmark passages in training documents, found through positional postings of their rarest words.

Every benchmark item is cut into windows of consecutive words, and the words of windows are counted in the corpus.
The postings of a window's rarest words, moved by their places in the window, are the only positions where the window
can start. They are intersected with those of the next rarest words while a text is being read, so that neither
postings nor texts are shuffled. The few passages that are left are compared with the whole windows.

One word in ten may be inserted, dropped or changed: its passage is a near match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.llm.tables import BROADCAST_ROWS, ascii_lower, broadcast_if_small, read, written

WINDOW_WORDS = 10
#: A near match has one inserted, dropped or changed word for so many words of its window; shorter windows match exactly.
EDIT_WORDS = 10
#: Words that a passage must share with a window before it is compared with all of it.
SHARED_WORDS = 3

#: Everything but ASCII letters and digits and the characters beyond ASCII separates words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text as it spells them; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def _term(word: Column) -> Column:
    """A number for a word, equal for upper and lower case. Terms only propose passages, which are then compared with A-Z alone folded."""
    return F.xxhash64(F.lower(word))


def benchmark_windows(items: DataFrame, window_words: int = WINDOW_WORDS, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows (window: words with A-Z lower-cased, item_ids). Shorter items are one window; items without words have none."""
    spelled = items.select(F.col(item_id).cast("string").alias("item_id"), F.transform(words(F.col(text)), ascii_lower).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return (
        spelled.filter(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), window_words).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _ranked_windows(docs: DataFrame, windows: DataFrame, edit_words: int) -> DataFrame:
    """Windows that can occur in `docs`: number, window, item_ids, edits, and their rarest terms (count in `docs`, term, place)."""
    terms = broadcast_if_small(written(windows.select(F.explode("window").alias("word")).select(_term(F.col("word")).alias("term")).distinct(), "terms"))
    counts = docs.select(F.explode(words(F.col("text"))).alias("word")).select(_term(F.col("word")).alias("term")).join(terms, "term").groupBy("term").count()
    return (
        windows.select("window", "item_ids", F.posexplode("window").alias("place", "word"))
        .withColumn("term", _term(F.col("word")))
        .join(written(counts, "counts"), "term", "left")
        .groupBy("window")
        .agg(F.first("item_ids").alias("item_ids"), F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "place"))).alias("terms"))
        .withColumn("edits", F.floor(F.size("window") / edit_words).cast("int"))
        # A window occurs nowhere if the corpus lacks more of its words than may be missing.
        .filter(F.get("terms", F.col("edits"))["count"] > 0)
        .select(F.monotonically_increasing_id().alias("number"), "window", "item_ids", "edits", F.slice("terms", 1, F.col("edits") + SHARED_WORDS).alias("terms"))
    )


def find_windows(docs: DataFrame, windows: DataFrame, edit_words: int = EDIT_WORDS, block_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Exact and near matches (doc_id, text_hash, first_word, words, exact, item_ids) of windows in texts (doc_id, text_hash, text).

    In a near match all words of the window but `edits` follow from some word on, each at most `edits` words behind
    its place. Only exact matches have their `first_word`. Upper and lower case of A-Z are equal. A match may be
    returned repeatedly. Windows are searched for in blocks of `block_rows` anchors, each with one pass over the texts.
    """
    ranked = written(_ranked_windows(docs, windows, edit_words), "windows")
    most = ranked.agg(F.max("edits")).first()[0] or 0
    # A match lacks `edits` words at most, so that it has one of the rarest `edits` + 1: its anchor.
    anchors = ranked.select("number", "edits", F.size("window").alias("size"), "terms", F.posexplode(F.slice("terms", 1, F.col("edits") + 1)).alias("rank", "anchor"))
    anchors = anchors.withColumn("others", F.filter("terms", lambda t, i: i != F.col("rank")))
    other = [F.get("others", F.lit(i)) for i in range(most + SHARED_WORDS - 1)]
    anchors = anchors.select(
        "number",
        "edits",
        "size",
        F.col("anchor.term").alias("anchor"),
        F.col("anchor.place").alias("place"),
        (F.size("others") - F.col("edits")).alias("needed"),
        *(o["term"].alias(f"term{i}") for i, o in enumerate(other)),
        *((o["place"] - F.col("anchor.place")).alias(f"shift{i}") for i, o in enumerate(other)),
    )
    anchors = written(anchors, "anchors")
    blocks = -(-anchors.count() // block_rows)

    spelled = docs.select("doc_id", "text_hash", words(F.col("text")).alias("spelled")).withColumn("terms", F.transform("spelled", _term))
    postings = spelled.select("doc_id", "text_hash", "spelled", "terms", F.posexplode("terms").alias("at", "term"))
    # Only functions that Spark compiles may follow here: others would copy a text's words for each of them.
    near = lambda i: reduce(Column.__or__, (F.get("terms", F.col("at") + F.col(f"shift{i}") + d).eqNullSafe(F.col(f"term{i}")) for d in range(-most, most + 1)))
    shared = reduce(Column.__add__, ((F.col(f"term{i}").isNotNull() & near(i)).cast("int") for i in range(len(other))))
    start = F.col("at") - F.col("place")
    first = F.greatest(start - F.col("edits"), F.lit(0))
    passage = F.slice("spelled", first + 1, start + F.col("size") + F.col("edits") - first)

    def passages(block: DataFrame) -> DataFrame:
        found = postings.join(F.broadcast(block), (F.col("term") == F.col("anchor")) & (shared >= F.col("needed")))
        return found.select("doc_id", "text_hash", "number", start.alias("start"), first.alias("first"), passage.alias("passage"))

    parts = [anchors.filter(F.pmod(F.xxhash64("number", "place"), F.lit(blocks)) == i) for i in range(blocks)] or [anchors]
    found = written(reduce(DataFrame.unionByName, map(passages, parts)), "passages").withColumn("passage", F.transform("passage", ascii_lower))

    size, edits, at = F.size("window"), F.col("edits"), F.col("start") - F.col("first")
    has = lambda i, begin: F.exists(F.sequence(F.lit(0), edits), lambda d: F.coalesce(F.get("passage", begin + i + d) == F.get("window", i), F.lit(False)))
    agrees = lambda begin: F.size(F.filter(F.sequence(F.lit(0), size - 1), lambda i: has(i, begin))) >= size - edits
    exact = (F.col("start") >= 0) & (F.slice("passage", F.greatest(at, F.lit(0)) + 1, size) == F.col("window"))
    return (
        found.join(ranked.select("number", "window", "item_ids", "edits"), "number")
        .withColumn("exact", exact)
        .filter(F.col("exact") | F.exists(F.sequence(at - edits, at), agrees))
        .select("doc_id", "text_hash", F.when(F.col("exact"), F.col("start")).alias("first_word"), size.alias("words"), "exact", "item_ids")
    )


def contaminated_documents(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    edit_words: int = EDIT_WORDS,
    block_rows: int = BROADCAST_ROWS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row (doc_id, text_hash, n_hit, item_ids, near_item_ids) per distinct document with an exact or near match of a benchmark window.

    `n_hit` counts the words that exact matches cover, `item_ids` lists their items and `near_item_ids` those of all matches.
    Rows with the same id and text are one document; an id may be null or have several texts.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    found = written(find_windows(keyed, written(benchmark_windows(items, window_words), "windows"), edit_words, block_rows), "matches")
    covered = found.filter("exact").select("doc_id", "text_hash", F.explode(F.expr("sequence(first_word, first_word + words - 1)")).alias("word")).distinct()
    hits = covered.groupBy("doc_id", "text_hash").agg(F.count("*").alias("n_hit"))
    found = found.select("doc_id", "text_hash", "exact", F.explode("item_ids").alias("item_id"))
    listed = lambda item: F.sort_array(F.collect_set(item))
    items_of = found.groupBy("doc_id", "text_hash").agg(listed(F.when(F.col("exact"), F.col("item_id"))).alias("item_ids"), listed("item_id").alias("near_item_ids"))
    same = F.col("h.doc_id").eqNullSafe(F.col("i.doc_id")) & (F.col("h.text_hash") == F.col("i.text_hash"))
    return items_of.alias("i").join(hits.alias("h"), same, "left").select("i.doc_id", "i.text_hash", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), "item_ids", "near_item_ids")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in every text of `documents`; `n_near_items` also counts items with one word of a passage edited."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = contaminated_documents(docs, read(spark, folder, "benchmark")).alias("f")
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words(F.col("text"))).cast("long").alias("n_words")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_hash") == F.col("f.text_hash"))
    none = F.array().cast("array<string>")
    item_ids = F.coalesce("item_ids", none)
    n_hit = F.coalesce("n_hit", F.lit(0))
    return sized.join(found, same, "left").select(
        "d.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.size(F.coalesce("near_item_ids", none)).cast("long").alias("n_near_items"),
    )
