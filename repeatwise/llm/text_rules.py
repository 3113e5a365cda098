"""Quality rules for texts, without labels: repetition and length, and how far a text is from the language it should be in.

Every language gets a reference: the shares of character classes and of its most common words. Documents are compared
with all references by Jensen-Shannon distance and judged by the nearest one, so they need no label themselves. Markup,
shouting, tables and word lists have other characters than prose, or lack its common words.
"""

from __future__ import annotations

import json
import math
from functools import reduce
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.llm.tables import read, written

#: Fewest words of a text, and largest share of words in repeated windows, in percent.
LEAST_WORDS = 10
WINDOW_WORDS = 5
MOST_REPEATED = 20
SYMBOLS = "#*$%&|<>"

#: Common words in a reference, and how many a language is searched for.
COMMON_WORDS, CANDIDATES = 30, 60
#: A reference is the median over this many parts of a language's texts. Copies of a text are all in the same part,
#: so no group of copies can move it, however large.
PARTS = 9
#: Fewest words of a language in each part; with fewer it gets no reference.
PART_WORDS = 200

#: Largest distances from the nearest reference.
MOST_CLASS_DISTANCE = 0.32
MOST_WORD_DISTANCE = 0.23
#: Fewest words of a text whose distances say something; shorter ones are judged by the other rules only.
COMPARED_WORDS = 60

_SPACE = r"[\x20\x09-\x0D]+"
#: Character classes; what is left are symbols.
CLASSES = {"lower": r"\p{Ll}+", "upper": r"\p{Lu}+", "space": _SPACE, "letter": r"[\p{L}\p{M}]+", "digit": r"\p{Nd}+", "mark": r"[.,;:!?'\"()-]+"}


class Reference(NamedTuple):
    """Shares in a language of the character classes, symbols last, and of the candidates for common words, 0 if not among them."""

    language: str
    classes: list[float]
    words: list[float]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACE), lambda w: w != "")


def common_words(docs: DataFrame, language: str = "lang", text: str = "text") -> list[str]:
    """Candidates for the common words of all languages: the most frequent words of each, lower-cased, that have a letter."""
    words = docs.filter(F.col(language).isNotNull()).select(F.col(language).alias("language"), F.explode(F.split(F.lower(text), _SPACE)).alias("word"))
    found = words.groupBy("language").agg(F.expr(f"approx_top_k(word, {2 * CANDIDATES}, 10000)").alias("top"))
    tops = [[top["item"] for top in row["top"] if any(map(str.isalpha, top["item"]))] for row in found.collect()]
    return sorted({word for top in tops for word in top[:CANDIDATES]})


def text_measures(docs: DataFrame, common: list[str], text: str = "text") -> DataFrame:
    """The columns of `docs` but the text, and a struct `measures` of numbers about the whole text; a null text is empty.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier line), n_repeat_words (words
    in windows of five that the text has twice or more), classes (characters of each class), common (the words of
    `common` in the text, as places in that list, with their counts), part (by the text, for references).
    """
    rest = F.struct(*(F.col(c) for c in docs.columns if c != text)) if len(docs.columns) > 1 else F.struct(F.lit(0))
    table = docs.select(rest.alias("rest"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    table = table.select("*", _words(F.col("text")).alias("words"), F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    size = lambda name: F.size(name).cast("long")
    kept = {
        "n_words": size("words"),
        "word_chars": F.length(F.translate("text", " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "part": F.pmod(F.xxhash64("text"), F.lit(PARTS)).cast("int"),
    }
    table = table.select(
        "rest", "text", *(value.alias(name) for name, value in kept.items()),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.sort_array(F.filter(F.split(F.lower("text"), _SPACE), lambda w: w.isin(common) if common else F.lit(False))).alias("found"),
    )
    table = _with_repeats(_with_classes(table, [*kept, "hashes", "found"]), [*kept, "classes", "found"])
    # Equal words are neighbours; each one's count is the way to the next other word.
    edge = F.filter(F.sequence(F.lit(0), F.size("found")), lambda i: (i == 0) | (F.get("found", i) != F.get("found", i - 1)))
    table = table.select("rest", *kept, "classes", "n_repeat_words", "found", F.when(F.size("found") > 0, edge).otherwise(F.array().cast("array<int>")).alias("edge"))
    place = lambda at: (F.array_position(F.array(*map(F.lit, common)), F.get("found", at)) - 1).cast("int") if common else F.lit(0)
    count = lambda at, i: F.struct(place(at).alias("word"), (F.coalesce(F.get("edge", i + 1), F.size("found")) - at).alias("count"))
    measures = F.struct(*kept, "n_repeat_words", "classes", F.transform("edge", count).alias("common"))
    return table.select("rest", measures.alias("measures")).select(*(F.col("rest")[c].alias(c) for c in docs.columns if c != text), "measures")


def _with_classes(table: DataFrame, kept: list[str]) -> DataFrame:
    """Adds `classes`, counted by taking one class after the other out of the text, and drops the text."""
    table = table.withColumn("sizes", F.array(F.length("text")))
    for pattern in CLASSES.values():
        table = table.withColumn("text", F.regexp_replace("text", pattern, "")).withColumn("sizes", F.concat("sizes", F.array(F.length("text"))))
    last = len(CLASSES)
    return table.select("rest", *kept, F.transform("sizes", lambda n, i: F.when(i < last, n - F.get("sizes", i + 1)).otherwise(n).cast("long")).alias("classes"))


def _with_repeats(table: DataFrame, kept: list[str]) -> DataFrame:
    """Replaces the word hashes by `n_repeat_words`."""
    at = lambda i: F.xxhash64(*(F.get("hashes", i + j) for j in range(WINDOW_WORDS)))
    starts = F.sequence(F.lit(0), F.size("hashes") - WINDOW_WORDS)
    table = table.select("rest", *kept, F.when(F.size("hashes") > WINDOW_WORDS, F.transform(starts, at)).alias("hashes"))
    # Few texts have a window twice; only theirs are sorted together with their places.
    placed = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
    table = table.select("rest", *kept, F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), placed).alias("windows"))
    same = lambda w, i: (w["hash"] == F.get("windows", i - 1)["hash"]) | (w["hash"] == F.get("windows", i + 1)["hash"])
    repeated = F.sort_array(F.transform(F.filter("windows", lambda w, i: F.coalesce(same(w, i), F.lit(False))), lambda w: w["start"]))
    table = table.select("rest", *kept, repeated.alias("repeated"))
    covered = F.transform("repeated", lambda start, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("repeated", i + 1) - start, F.lit(WINDOW_WORDS))))
    return table.select("rest", *kept, F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda x, y: x + y), F.lit(0)).cast("long").alias("n_repeat_words"))


def language_references(measured: DataFrame, candidates: int, language: str = "lang") -> list[Reference]:
    """The reference of each labelled language that has enough words, from all its texts measured with that many candidates."""
    labelled = measured.filter(F.col(language).isNotNull()).select(F.col(language).alias("language"), "measures.*")
    classes = [F.sum(F.col("classes")[i]).alias(f"class{i}") for i in range(len(CLASSES) + 1)]
    parts: dict[str, list] = {}
    for row in labelled.groupBy("language", "part").agg(F.sum("n_words").alias("words"), *classes).collect():
        parts.setdefault(row["language"], []).append(row)
    counted = labelled.select("language", "part", F.explode("common").alias("found")).groupBy("language", "part", "found.word").agg(F.sum("found.count").alias("count"))
    counts = {(row["language"], row["part"], row["word"]): row["count"] for row in counted.collect()}
    references = []
    for name, rows in sorted(parts.items()):
        if len(rows) < PARTS or min(row["words"] for row in rows) < PART_WORDS:
            continue
        shares = [median(row[f"class{i}"] / sum(row[3:]) for row in rows) for i in range(len(CLASSES) + 1)]
        words = [median(counts.get((name, row["part"], word), 0) / row["words"] for row in rows) for word in range(candidates)]
        top = set(sorted(range(candidates), key=lambda w: (-words[w], w))[:COMMON_WORDS])
        references.append(Reference(name, [x / sum(shares) for x in shares], [share if w in top else 0.0 for w, share in enumerate(words)]))
    return references


_REFERENCES = "array<struct<language: string, classes: array<double>, words: array<double>, total: double>>"


def _divergence(p: Column, q: Column) -> Column:
    """What one bin adds to the Jensen-Shannon divergence, in bits."""
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return (part(p) + part(q)) / 2


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda x, y: x + y)


def reference_distances(references: list[Reference]) -> Column:
    """From `measures`, a struct (word_distance, class_distance, language) for the reference whose common words are nearest.

    A text of n words differs by chance from the shares it is drawn from, by about bins / (8 n ln 2) bits; the
    divergence of words is taken beyond that. Null without references or words.
    """
    n = F.col("measures.n_words")
    known = F.from_json(F.lit(json.dumps([r._asdict() | {"total": sum(r.words)} for r in references])), _REFERENCES)
    characters = reduce(Column.__add__, (F.col("measures.classes")[i] for i in range(len(CLASSES) + 1)))

    def distances(reference: Column) -> Column:
        classes = _sum(F.transform("measures.classes", lambda count, i: _divergence(count / characters, F.get(reference["classes"], i))))
        seen = F.filter("measures.common", lambda w: F.get(reference["words"], w["word"]) > 0)
        # Shares of the text and of the reference in the words that the text has, and their divergence.
        start = F.struct(F.lit(0.0).alias("p"), F.lit(0.0).alias("q"), F.lit(0.0).alias("bits"))

        def add(total: Column, word: Column) -> Column:
            p, q = word["count"] / n, F.get(reference["words"], word["word"])
            return F.struct((total["p"] + p).alias("p"), (total["q"] + q).alias("q"), (total["bits"] + _divergence(p, q)).alias("bits"))

        everything = reference["total"]
        # Words that only the reference has add half their share; all others are one bin.
        finish = lambda total: total["bits"] + (everything - total["q"]) / 2 + _divergence(F.greatest(1 - total["p"], F.lit(0.0)), 1 - everything)
        words = F.aggregate(seen, start, add, finish) - COMMON_WORDS / (8 * math.log(2)) / n
        distance = lambda bits, name: F.sqrt(F.greatest(bits, F.lit(0.0))).alias(name)
        return F.struct(distance(words, "word_distance"), distance(classes, "class_distance"), reference["language"].alias("language"))

    return F.when(n > 0, F.array_min(F.transform(known, distances)))


def judged_texts(docs: DataFrame, language: str = "lang", text: str = "text") -> DataFrame:
    """The columns of `docs` but the text, then `measures`, `nearest` (see `reference_distances`), `base_failed` and `kept`.

    The base rules fail texts of fewer than ten words and those with more than a fifth of their words in repeated
    windows. Other texts are dropped if they are too far from every language. Without labelled languages of some size
    there is nothing to compare with, and only the base rules count. `docs` must not have columns of these four names.
    """
    common = common_words(docs, language, text)
    measured = written(text_measures(docs, common, text), "measures")
    n, repeated = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    far = (F.col("nearest.word_distance") > MOST_WORD_DISTANCE) | (F.col("nearest.class_distance") > MOST_CLASS_DISTANCE)
    return (
        measured.withColumn("nearest", reference_distances(language_references(measured, len(common), language)))
        .withColumn("base_failed", (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce((n >= COMPARED_WORDS) & far, F.lit(False)))
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' numbers and verdict for every text of `documents`."""
    found = judged_texts(read(spark, folder, "documents").select("doc_id", "lang", "text"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *(F.col(f"measures.{name}") for name in measures), "base_failed", "kept", "nearest.word_distance", "nearest.class_distance")
