"""Very long, repetitive and odd texts, and benchmark search against plain edit distances. All texts are made up."""

from __future__ import annotations

import random
import time

from revcycle.llm import decontaminate, language_id, line_dedup


def fewest_edits(item: str, text: str) -> int:
    """The fewest edits that turn the item into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(pick: random.Random, text: str, n: int) -> str:
    letters = list(text)
    for _ in range(n):
        i = pick.randrange(1, len(letters) - 1)
        kind = pick.randrange(3)
        letters[i : i + (kind > 0)] = [] if kind == 2 else [pick.choice("xyz")]
    return "".join(letters)


def test_all_allowed_matches_are_found(spark):
    pick = random.Random(6)
    noise = lambda n: "".join(pick.choices("abcdefghijkl", k=n))
    items = [(n, noise(n)) for n in range(10, 61)]
    docs = [(100 * n + i, noise(30) + edited(pick, item, i % 5) + noise(30)) for n, item in items for i in range(8)]
    found = decontaminate.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    own = {(d, n) for d, text in docs for n, item in items if d // 100 == n and fewest_edits(item, text) <= int(decontaminate.EDITS * n)}
    assert len(own) > 150 and got == own


def test_a_repeated_syllable_is_searched_in_bounded_memory():
    index = decontaminate.ItemIndex([(1, b"la" * 100)], decontaminate.GRAM)
    begin = time.monotonic()
    assert index.matches(b"no " + b"la" * 250_000) in ([(1, at, 0)] for at in range(4))
    assert time.monotonic() - begin < 60


def test_line_windows_of_very_long_documents(spark):
    shared = [f"line {i}" for i in range(100_000)]
    docs = [(1, "\n".join(shared)), (2, "\n".join(["own", *shared, "last"]))]
    begin = time.monotonic()
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (len(r.text), r.removed_lines) for r in rows} == {1: (len(docs[0][1]), 0), 2: (8, 100_000)}
    assert time.monotonic() - begin < 120


def test_texts_without_letters_have_no_language(spark):
    learned = {"xx": b"abc abd abe " * 50, "yy": b"xyz xyw xyv " * 50}
    texts = ["½ ①", "Ⅳ 12 _", "", None, "abc abd abe abc abd abe", "q"]
    rows = language_id.identify(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string"), learned)
    got = {r.i: r.lang_pred for r in rows.collect()}
    assert [got[i] for i in range(5)] == ["und"] * 4 + ["xx"]
    assert {r.i for r in rows.where(language_id.accepted()).collect()} == {4}
