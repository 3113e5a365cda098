"""Personal data, periodic runs, text rules and whitening against brute force; all texts and numbers are made up for the tests."""

from __future__ import annotations

import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from repeatwise.llm import near_duplicates, periodic_runs, personal_data, text_rules, whitening

WORD = re.compile("[^\x20\x09-\x0d]+")


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_equals_a_plain_search():
    rng = random.Random(4)
    anchors = personal_data._automaton()
    digits = lambda text: re.sub("[^0-9]", "", text)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    found = Counter()
    for _ in range(30_000):
        text = "".join(rng.choices(["a", "@", ".", "1", "25", "007", "-", " ", "+", "(", "é", "4111 1111 1111 1111", "a@b.c", "1.2.3."], k=rng.randint(1, 25)))
        want = {(kind, m.start(), m.end()) for kind, (rule, valid) in rules.items() for m in re.finditer(rule, text) if valid(m[0])}
        assert {(kind, start, end) for start, _, kind, end in personal_data.text_spans(text, anchors) if kind in rules} == want, text
        found.update(kind for kind, *_ in want)
    assert all(found[kind] > 100 for kind in rules)


def test_long_digit_runs_take_time_in_proportion():
    anchors = personal_data._automaton()
    begin = time.monotonic()
    assert personal_data.text_spans("0" * 5000 + ".1.1.1", anchors) == [(0, 1, "ip", 5006)]
    assert personal_data.text_spans("7" * 1_000_000 + " " + "1." * 100_000, anchors)[:1] == [(1_000_001, 1, "ip", 1_000_008)]
    assert time.monotonic() - begin < 20


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs(spark):
    rng = random.Random(7)
    texts = [None, "", " \n", "x " * 6, "a b c d e f", "é  zwei\té  zwei " * 5]
    for _ in range(300):
        blocks = [[rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 9))] * rng.randint(1, 7) for _ in range(rng.randint(1, 5))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(sum(blocks, [])))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, "x " * 6, "x")], "doc_id long, text string, runs string").repartition(3)
    got = periodic_runs.periodic_runs(docs).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        words, gone = WORD.findall(row["text"] or ""), set()
        want = runs_of(words)
        for start, length, period in want:
            gone |= set(range(start + period, start + length))
        assert [tuple(r) for r in row["runs_"]] == want and row["runs"] == "x"
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    report = {r["doc_id"]: r for r in periodic_runs.run_report(docs.where("doc_id > 0")).collect()}
    assert tuple(report[3])[1:6] == (1, 0, 6, 1, 6000) and tuple(report[4])[1:6] == (0, None, None, None, None)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


def test_a_text_is_cut_at_rare_words_until_nothing_changes():
    # Without y, one side has x three times only; without x, z is left in two short pieces.
    text = "z z x z x y x z x z z b b b b b b".split()
    number = {w: i for i, w in enumerate(dict.fromkeys(text))}
    left = periodic_runs.frequent_segments(np.array([number[w] for w in text]), np.zeros(len(text), dtype=int))
    assert [text[i] for i in left] == ["b"] * 6


def test_text_rules(spark, data_dir):
    texts = [None, "", "one two", "a b c d e f g h i j k", "a b c d e " * 3, "a a a a a a a b c d e f g", "x | # $\nsame line\n\nsame line\n \n", "é" * 30]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, words string")
    for row in text_rules.judged_texts(docs).collect():
        text = texts[row["doc_id"]] or ""
        words, measures = WORD.findall(text), row["measures"]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (measures["n_words"], measures["word_chars"]) == (len(words), sum(map(len, words)))
        assert (measures["n_dup_lines"], measures["n_repeat_words"]) == (len(lines) - len(set(lines)), len(repeated))
        assert measures["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>") and sum(measures["classes"]) == len(text)
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) != row["kept"] and row["words"] == "x"
    assert text_rules.judged_texts(docs.limit(0)).count() == 0
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    judged = text_rules.document_rules(spark, f"{data_dir}/sf0.01").join(labels, "doc_id").where("not base_failed").collect()
    good, bad = ([r["kept"] for r in judged if r["quality"] == quality] for quality in (1, 0))
    assert np.mean(good) > 0.99 and np.mean(bad) < 0.2


def test_whitening(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(400, 70)) @ rng.normal(size=(70, 70)) * 20).astype(int) + 10**9
    odd = [None, [], [1] * 69, [None] * 70, [2**60] * 70]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(-1, v) for v in odd]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, "vec_id long, vector array<bigint>").repartition(3), 10).toPandas()
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ vectors[:, ::-1][:, :10] / np.sqrt(values[::-1][:10])
    found = found.sort_values(["vec_id", "component"])
    got = found["whitened"].to_numpy().reshape(n, 10)
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-6
    assert (found["deviation"].to_numpy()[::10] == ((n * x - total) ** 2).sum(axis=1)).all()
    assert np.allclose(found["explained"][:10], values[::-1][:10] / values.sum()) and found["identity_error"].max() < 1e-9
    for few in ([(1, [1, 2])], [(1, [1, 2]), (2, [1, 2])], []):
        assert whitening.whitened_vectors(spark.createDataFrame(few, "vec_id long, vector array<bigint>")).count() == 0
    line = spark.createDataFrame([(1, [0, 5]), (None, [2, 5])], "vec_id long, vector array<bigint>")
    assert sorted(abs(r["whitened"]) for r in whitening.whitened_vectors(line).collect()) == [1.0, 1.0]


def test_signatures_take_little_memory_beside_the_texts():
    texts = [" ".join(f"w{i}x{j}" for j in range(2000)) for i in range(600)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(600)), pa.array(range(600)), pa.array(texts)], ["doc_id", "text_hash", "text"])
    tracemalloc.start()
    rows = sum(len(part) for part in near_duplicates._signer(3, 28)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 600 and peak < 60e6
