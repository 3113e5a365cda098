"""Mixing of sources to target weights, as fixed-length blocks of words dealt to output shards.

The words of each source are laid end to end and cut into blocks of `block_words`. A source's target says how
many block slots it gets; every slot draws its output shard, so that the counts of a source over the shards
are multinomial. Slots are mapped to blocks through a pseudorandom permutation of the source's block numbers,
a new one for each pass over the source, and joined with the blocks by source and number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repeatwise.llm.tables import read, written

#: Weights of the sources in code-point order, repeated as often as needed; no source comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
BUDGET = 1.5
#: Most times that a source is used.
MOST_REPEATS = 2
BLOCK_WORDS = 128
SHARDS = 64
SEED = 17
#: Parts that a source's documents are laid out in, each by a task of its own.
PARTS = 1024

#: Any prime above the number of blocks of a source makes `number * prime`, modulo that number, a permutation.
_PRIMES = (2**61 - 1, 10**18 + 3, 10**18 + 9)
_WORDS = r"(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+){1,"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    # One letter for each word: an array of a very long text's words would take many times its memory.
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")
    return F.length(F.translate(marks, " \t\n\x0b\f\r", "")).cast("long")


def source_targets(sizes: DataFrame, budget: float = BUDGET, weights: tuple = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: (source, source_size, target) from (source, source_size).

    The budget is shared by weight. No source gets more than `most` times its size; what is above goes to the
    others by weight, until none is above. Sources fill up in the order of size by weight, so the final share
    per weight follows from running sums in that order. Sources without words get 0.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * most)
        .withColumn("total", F.sum("source_size").over(everything) * budget)
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        # The share per weight at the first source that it doesn't fill; at later ones it is smaller.
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def lay_out(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", parts: int = PARTS) -> DataFrame:
    """Each row's place in its source: doc_id, text_hash, source, size in words, `part` and `row` (unique in a source), `start` (words before it).

    Rows are ordered by hashes of id and text, so that a source that holds most rows is laid out by many tasks.
    Equal rows are interchangeable; each gets a place of its own.
    """
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    sized = sized.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(parts)).cast("int"))
    in_part = Window.partitionBy("source", "part").orderBy("doc_id", "size", "text_hash")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sized.groupBy("source", "part").agg(F.sum("size").alias("words")).select(
            F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")
        )
    )
    return (
        sized.withColumn("row", F.row_number().over(in_part))
        .withColumn("before", F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
        .select("doc_id", "text_hash", "source", "size", "part", "row", (F.col("offset") + F.col("before")).alias("start"))
    )


def mix_sources(placed: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The mix as pieces of documents: shard, slot, the columns of `placed`, piece (its number in the document), first_word, words.

    `placed` comes from `lay_out`, `targets` from `source_targets`. A source's last, shorter block keeps its
    place in every pass, and its last slot is cut to the words that its target still lacks, so that each source
    gives its target to the word. The same rows and seed give the same mix.
    """
    # Spark would merge the few rows that the slots come from into one task, if the number of tasks weren't given.
    tasks = shards + int((targets.agg(F.sum("target")).first()[0] or 0) / block_words / 1_000_000)
    full = F.ceil(F.col("source_size") / block_words)
    slots = (
        targets.select("source", "source_size", F.round("target").cast("long").alias("target"), full.alias("blocks"))
        .filter("target > 0")
        # A pass over the source has all its blocks; the last pass has as many as the target needs.
        .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("target") - 1) / F.col("source_size")))))
        .withColumn("due", F.least("source_size", F.col("target") - F.col("pass") * F.col("source_size")))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.ceil(F.col("due") / block_words) - 1) / 10_000))))
        .repartition(tasks, "source", "pass", "chunk")
        .withColumn("order", F.explode(F.sequence(F.col("chunk") * 10_000, F.least(F.col("chunk") * 10_000 + 9_999, F.ceil(F.col("due") / block_words) - 1))))
        .withColumn("number", _permuted(F.col("order"), F.floor(F.col("source_size") / block_words), F.col("pass"), F.col("source"), seed))
        .select(
            F.col("source").alias("of"),
            (F.col("pass") * F.col("blocks") + F.col("order")).alias("slot"),
            "number",
            F.least(F.lit(block_words), F.col("due") - F.col("order") * block_words).alias("use"),
        )
        .withColumn("shard", F.pmod(F.xxhash64("of", "slot", F.lit(seed)), F.lit(shards)).cast("int"))
    )
    end = F.col("start") + F.col("size")
    first = F.floor(F.col("start") / block_words)
    pieces = (
        placed.filter("size > 0")
        .withColumn("block", F.explode(F.sequence(first, F.floor((end - 1) / block_words))))
        .withColumn("from", F.greatest("start", F.col("block") * block_words))
        .withColumn("to", F.least(end, (F.col("block") + 1) * block_words))
    )
    used = F.least("to", F.col("block") * block_words + F.col("use")) - F.col("from")
    return (
        # Slots grow with the corpus, which Spark can't tell from the few targets they come from.
        pieces.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")))
        .withColumn("words", used)
        .filter("words > 0")
        .select("shard", "slot", *placed.columns, (F.col("block") - first).cast("int").alias("piece"), (F.col("from") - F.col("start")).alias("first_word"), "words")
    )


def _cut(text: Column, head: Column, block_words: int) -> Column:
    """The text in pieces: one of `head` words, then some of `block_words` and a rest. White space stays with the word before it."""
    begin = F.regexp_substr(text, F.concat(F.lit(r"^[\x20\x09-\x0D]*" + _WORDS), head, F.lit("}")))
    rest = F.regexp_extract_all(F.substring(text, F.length(begin) + 1, F.length(text)), F.lit(f"{_WORDS}{block_words}}}"), F.lit(0))
    return F.concat(F.array(begin), rest)


def _permuted(order: Column, blocks: Column, turn: Column, source: Column, seed: int) -> Column:
    """A permutation of the numbers below `blocks`, another one for each source and pass; the number `blocks` itself stays."""
    within = F.greatest(blocks, F.lit(1)).cast("decimal(18,0)")
    shift = F.pmod(F.xxhash64(source, turn, F.lit(seed)), F.greatest(blocks, F.lit(1))).cast("decimal(18,0)")
    primes = F.array(*(F.lit(prime).cast("decimal(19,0)") for prime in _PRIMES))
    # Two of the three primes, other ones in the next pass: with the same ones it would be the last pass moved on.
    factor = lambda i: F.get(primes, F.pmod(F.xxhash64(source, F.lit(seed)) % len(_PRIMES) + turn + i, F.lit(len(_PRIMES))).cast("int"))
    step = lambda x, i: (x.cast("decimal(18,0)") * factor(i) % within + shift) % within
    return F.when(order < blocks, reduce(step, range(2), order).cast("long")).otherwise(order)


def mixed_texts(docs: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix of `docs` as rows (shard, slot, source, doc_id, first_word, words, text); those of a slot make up one block.

    Blocks are laid out and dealt without the texts. Each text is then fetched once, for all of its pieces.
    """
    placed = written(lay_out(docs), "places")
    targets = written(source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    owner = F.xxhash64("doc_id", "source").alias("owner")
    of_row = ["doc_id", "text_hash", "source", "part", "row", "start"]
    taken = mix_sources(placed, targets, block_words).groupBy(*of_row).agg(F.collect_list(F.struct("shard", "slot", "piece", "first_word", "words")).alias("taken"))
    # Equal rows have places of their own, but one text serves them all.
    texts = docs.select(owner, F.xxhash64("text").alias("text_hash"), "text").dropDuplicates(["owner", "text_hash"])
    cut = _cut(F.col("text"), block_words - F.col("start") % block_words, block_words)
    # The pieces are bound to a variable, so that a text is cut once.
    filled = F.transform(F.array(cut), lambda pieces: F.transform("taken", lambda t: t.withField("text", F.get(pieces, t["piece"]))))[0]
    return (
        taken.select(owner, *of_row, "taken")
        .join(texts.hint("merge"), ["owner", "text_hash"])
        .select("source", "doc_id", F.explode(filled).alias("t"))
        .select("t.shard", "t.slot", "source", "doc_id", "t.first_word", "t.words", F.regexp_substr("t.text", F.concat(F.lit(_WORDS), F.col("t.words"), F.lit("}"))).alias("text"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, source, part, row, size, source_size, target, taken (words that the mix takes, repeats counted)."""
    placed = written(lay_out(docs), "places")
    targets = written(source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    taken = mix_sources(placed, targets).groupBy("source", "part", "row").agg(F.sum("words").alias("taken"))
    named = lambda table, prefix, keys: table.select(*(F.col(c).alias(f"{prefix}{c}") if c in keys else c for c in table.columns))
    taken, targets = named(taken, "taken_", ["source", "part", "row"]), named(targets, "target_", ["source"])
    same = F.col("source").eqNullSafe(F.col("taken_source")) & (F.col("part") == F.col("taken_part")) & (F.col("row") == F.col("taken_row"))
    return (
        placed.join(taken, same, "left")
        .join(F.broadcast(targets) if targets.count() <= 10_000 else targets, F.col("source").eqNullSafe(F.col("target_source")))
        .select("doc_id", "source", "part", "row", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mix of all `documents` takes."""
    return mixed_documents(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
