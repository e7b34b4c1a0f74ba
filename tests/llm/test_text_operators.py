"""The text operators against brute force, round trips and odd rows. All texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from revcycle.llm import decontaminate, fingerprints, language_id, line_dedup, lm_score, near_dedup, packing, sharding, url_filter, warc
from revcycle.llm.common import new_folder
from revcycle.llm.queries import SPECIAL

LAYOUT = "doc_id long, text string, lang string, score string, fingerprint string, removed_lines string, block string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = "amber birch cedar delta ember fjord grove heath islet jetty knoll larch maple north ocean pearl quartz river slate tundra".split()


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


# Nulls, empty and white texts, copies, a repeated row, a very long text, and columns named like results.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (5, "one"), (6, words(1, 20_000)), (7, "a\nb\nc\nd"), (8, "x\na\nb\nc\nd"), (9, "Ünïcode 中文 🙂"), (None, "no id"), (None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, None if (i or 0) % 2 else "en", "s", "f", "r", "b") for i, t in ODD], LAYOUT)


def leaks(docs):
    return decontaminate.find_benchmark_items(docs, docs.sparkSession.createDataFrame([(1, "one"), (2, None), (3, "one")], "item_id int, text string"))


OPERATORS = {
    "shards": sharding.shard_documents,
    "near copies": near_dedup.near_duplicate_groups,
    "lines": line_dedup.drop_repeated_lines,
    "language": lambda docs: language_id.identify(docs, language_id.learn_dictionaries(docs)),
    "packing": lambda docs: packing.pack_documents(docs, RANKS).where("start = 0"),
    "code length": lm_score.score_documents,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd, name):
    result = OPERATORS[name](odd)
    assert sorted(str(r.doc_id) for r in result.select("doc_id").collect()) == sorted(str(i) for i, _ in ODD)
    assert OPERATORS[name](odd.limit(0)).count() == 0


def test_shards_are_the_smallest_possible(spark):
    pick = random.Random(3)
    texts = ["x" * pick.randrange(400) + str(pick.randrange(60)) for _ in range(500)] + ["hot"] * 200
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 7).collect()
    by_shard, shard_of = defaultdict(list), defaultdict(set)
    for r in rows:
        by_shard[r.shard].append(r)
        shard_of[texts[r.doc_id]].add(r.shard)
        assert r["size"] == len(texts[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
    assert all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by_shard.values())
    sizes = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.shard, r.slot)):
        sizes[texts[r.doc_id]] += r["size"]
    groups, used = list(sizes.values()), max(sum(r["size"] for r in part) for part in by_shard.values())

    def needed(capacity: int) -> int:
        shards, left = 0, 0
        for size in groups:
            if size > left:
                shards, left = shards + 1, capacity
            left -= size
        return shards

    best = next(c for c in range(max(groups), sum(groups) + 1) if needed(c) <= 7)
    assert used <= best


def test_near_copies_equal_brute_force(spark):
    base = [words(i, 60) for i in range(30)]
    texts = base + [b.replace("amber", "AMBER", 1) for b in base] + [" ".join(b.split()[:-1]) for b in base] + ["", " "]

    def plain(text: str) -> int:
        w = text.lower().split()
        grams = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_dedup.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (prints[i], group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("cross", [False, True])
def test_tree_links_join_all_within_the_radius(cross):
    pick = random.Random(5)
    centre = pick.getrandbits(64)
    values = np.array([centre ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(1, 7))) for _ in range(150)], np.uint64)
    part = np.arange(150) % 2 if cross else np.zeros(150, int)

    def joined(links):
        group = list(range(150))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return {frozenset(i for i in range(150) if group[i] == g) for g in group}

    every = [(a, b) for a in range(150) for b in range(a) if int(values[a] ^ values[b]).bit_count() <= 4 and (not cross or part[a] != part[b])]
    assert joined(near_dedup.spanning_links(values, part, cross, 4)) == joined(every)


def test_repeated_lines_go_from_later_documents(spark):
    docs = [(1, "p\nq\nr\ns\nown"), (2, "new\np\nq\nr\ns\nend"), (3, "q\nr"), (4, "p\nq\nr\nx\np\nq\nr")]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in rows} == {1: ("p\nq\nr\ns\nown", 0), 2: ("new\nend", 4), 3: ("q\nr", 0), 4: ("x", 6)}


def test_packed_ids_are_the_documents(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    tokenizer.encode_special_tokens = True
    texts = [words(9, 900), "a  b   c \n d ", "x\0y", "<|endoftext|>", "", words(8, 50)]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), RANKS, 64).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes()
    places = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]


def test_benchmark_items_are_found_with_few_edits(spark):
    item = words(20, 30)
    edited = item.replace(item.split()[10], "other", 1)
    docs = [(1, words(21, 80) + " " + item + " " + words(22, 80)), (2, words(23, 50) + " | " + edited.upper().replace(" ", " | ")), (3, words(24, 300)), (4, item[: len(item) // 2]), (5, None)]
    found = decontaminate.find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.edits > 0) for r in found.collect()} == {(1, 7, False), (2, 7, True)}


def test_short_benchmark_items_and_odd_documents(odd):
    assert sorted((r.doc_id, r.item_id) for r in leaks(odd).collect()) == [(4, 1), (4, 3), (5, 1), (5, 1), (5, 3), (5, 3)]
    assert leaks(odd.limit(0)).count() == 0


def test_code_length_is_a_probability_and_learns(spark):
    symbols = [bytes([b]) for b in range(256) if bytes([b]) not in lm_score.MARKS and bytes([b]) != lm_score.END] + [lm_score.END]
    counts = {b"": {97: 3, 98: 1}, b"a": {98: 2, 97: 1}, b"ba": {98: 1}}
    trie = lm_score.ByteTrie(counts)
    for context in (b"", b"a", b"ba", b"zz"):
        assert abs(sum(10 ** trie.log10(context + s) for s in symbols) - 1) < 1e-9
    docs = spark.createDataFrame([(i, words(i, 200)) for i in range(60)], "doc_id long, text string")
    held_out = lm_score.score_documents(docs).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens"), F.count("*")).first()
    assert held_out[2] == 201 * held_out[3] and held_out[0] > -4.5 * held_out[2]


def test_language_of_held_out_texts(spark):
    make = lambda i, lang: " ".join(random.Random(i).choices({"xx": WORDS[:10], "yy": WORDS[10:]}[lang], k=40))
    rows = [(i, make(i, lang), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs.where("doc_id >= 80"), language_id.learn_dictionaries(docs.where("doc_id < 80")))
    assert found.where("lang = lang_pred").count() == 40 and found.where(language_id.accepted()).count() == 40


def test_fingerprints_find_all_within_the_radius(spark):
    pick = random.Random(2)
    base = [pick.getrandbits(63) for _ in range(20)]
    values = base + [b ^ sum(1 << i for i in pick.sample(range(63), pick.randrange(6))) for b in base for _ in range(5)]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    near = fingerprints.count_near(prints, prints, 3).collect()
    assert {r.fingerprint: r.near for r in near} == {v: sum((v ^ o).bit_count() <= 3 for o in values) for v in values}
    texts = spark.createDataFrame([(1, "long words decide here"), (2, "long words decide here"), (3, None), (4, "")], "k int, t string")
    found = {r.k: r.fingerprint for r in fingerprints.fingerprint_texts(texts, ["k"], "t").collect()}
    assert found[1] == found[2] != 0 and found[3] == found[4] == 0


def test_archive_round_trip(spark):
    pages = [(3, "http://a/é", "same"), (1, None, "same"), (2, "http://b", None), (4, "http://c", ""), (5, "http://d", "🙂" * 70_000)]
    manifest = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), new_folder(spark, "test"), file_bytes=200)
    rows = {r.key: r for r in warc.read_archive(manifest).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), 5: ("response", None)}
    assert bytes(rows[5].payload).decode() == pages[4][2] and rows[3].payload_bytes == 4 and rows[3].payload_digest == warc.payload_digest(b"same")


def test_url_rules_and_labelled_templates(spark):
    urls = ["http://WWW.a.net/x", "http://example.net/en/1", "https://b.org/fr", "https://b.org/fr/2?x", "nothing", None, "http://anet/q", "http://a.net"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://h.com/{'bad' if i % 2 else 'good'}/{i}") for i in range(200)]
    labels = spark.createDataFrame([(100 + i, bool(i % 2)) for i in range(160)], "page_id long, bad boolean")
    rows = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), labels, ["net/"], ["example.net/en/", "org/fr/"]).collect()}
    assert [rows[i].rule for i in range(8)] == ["net/", "example.net/en/", None, "org/fr/", None, None, None, None]
    assert (rows[0].host, rows[0].path, rows[4].host, rows[5].path) == ("www.a.net", "/x", "", "")
    assert all(rows[100 + i].verdict == ("block" if i % 2 else "allow") for i in range(200))


def test_code_length_depends_on_the_order_of_words(spark):
    line = " ".join(WORDS)
    mixed = " ".join(random.Random(1).sample(WORDS, len(WORDS)))
    docs = [(i, line) for i in range(60)]
    out = [i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 10 == 0][:2]
    rows = lm_score.score_documents(spark.createDataFrame([*docs, (out[0], line), (out[1], mixed)], "doc_id long, text string")).collect()
    score = {r.doc_id: (r.base_score, r.score) for r in rows}
    assert abs(score[out[0]][0] - score[out[1]][0]) < 1e-9 and score[out[0]][1] > score[out[1]][1] + 5


def test_language_of_a_very_long_text_is_accepted(spark):
    pick = random.Random(4)
    words_of = {lang: ["".join(pick.choices(letters, k=7)) for _ in range(4000)] for lang, letters in (("xx", "abcdefghij"), ("yy", "klmnopqrst"))}
    make = lambda lang, n: " ".join(pick.choices(words_of[lang], k=n))
    dictionaries = language_id.learn_dictionaries(spark.createDataFrame([(make(lang, 300), lang) for lang in ("xx", "yy") * 60], "text string, lang string"))
    found = language_id.identify(spark.createDataFrame([(make("yy", 400_000),)], "text string"), dictionaries)
    assert found.where(language_id.accepted()).first().lang_pred == "yy"


def test_sections_deep_in_a_path_are_told_apart(spark):
    slug = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    pages = [(i, f"http://h.com/2024/05/06/{'good' if i % 4 else 'bad'}/{slug(i)}") for i in range(400)]
    labels = spark.createDataFrame([(i, i % 4 == 0) for i in range(300)], "page_id long, bad boolean")
    rows = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), labels, [], []).collect()
    assert {(r.page_id % 4 == 0, r.verdict, r.template) for r in rows} == {(True, "block", "/#/#/#/bad/*"), (False, "allow", "/#/#/#/good/*")}


def test_names_of_special_tokens_give_their_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    name = "<|endoftext|>"
    texts = [name, f"a {name} b", f"a\n {name}  c{name}{name}\n", "a <|endoftext| > b", words(7, 20)]  # made up for this test
    special = {name: tokenizer.token_to_id(name)}
    assert special == SPECIAL
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), RANKS, 1 << 20, special=special).collect()
    ids = {p.doc_id: np.frombuffer(p.ids, "<u4").tolist() for p in pieces}
    assert ids == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, packing.DOCUMENT_END] for i, t in enumerate(texts)}


def test_copies_of_one_text_do_not_crowd_out_a_language(spark):
    make = lambda i: " ".join(random.Random(i).choices(WORDS, k=20))
    texts = [make(i) for i in range(200)]
    docs = spark.createDataFrame([(t, "xx") for t in texts + texts[:1] * 100_000], "text string, lang string")
    learned = language_id.learn_dictionaries(docs)["xx"].decode()
    whole = [t for t in texts if t in learned]
    assert len(whole) == language_id.SAMPLE_TEXTS and all(learned.count(t) == 1 for t in whole)


def plain_templates(paths, labels):
    """Templates of paths (lists of segments) by walking the tree one branch at a time."""
    done = {}

    def walk(members, level, template):
        done.update({m: template for m in members if len(paths[m]) == level})
        members = [m for m in members if len(paths[m]) > level]
        branches = {}
        for m in members:
            branches.setdefault(paths[m][level], []).append(m)
        count = lambda ms: (sum(labels[m] is not None for m in ms), sum(bool(labels[m]) for m in ms))
        all_n, all_b = count(members)
        merged = []
        for part, ms in branches.items():
            n, b = count(ms)
            others = all_n - n
            stays = len(branches) == 1
            if not stays and n >= url_filter.SUPPORT and others:
                share = all_b / all_n
                error = (share * (1 - share) * (1 / n + 1 / others)) ** 0.5
                stays = abs(b / n - (all_b - b) / others) > url_filter.APART * error
            if stays:
                walk(ms, level + 1, f"{template}/{part}")
            else:
                merged += ms
        if merged:
            walk(merged, level + 1, f"{template}/*")

    walk(range(len(paths)), 0, "")
    return done


def test_templates_equal_those_of_a_plain_walk(spark):
    pick = random.Random(8)
    paths = [[pick.choice("abc") for _ in range(pick.randrange(1, 7))] for _ in range(1500)] + [["trap"] * 3 + [c] + ["x"] * 500 for c in "pq"]
    labels = [pick.random() < (0.9 if p[0] == "a" and p[1:2] == ["b"] else 0.1) if pick.random() < 0.5 else None for p in paths]
    pages = spark.createDataFrame([(i, "http://h.com/" + "/".join(p)) for i, p in enumerate(paths)], "page_id long, url string")
    marks = spark.createDataFrame([(i, x) for i, x in enumerate(labels) if x is not None], "page_id long, bad boolean")
    found = {r.page_id: r.template for r in url_filter.judge_urls(pages, marks, [], []).collect()}
    assert found == plain_templates(paths, labels)


def test_addresses_and_archives_of_empty_tables_and_clashing_columns(spark):
    layout = "page_id long, url string, html string, host string, key string, payload int, part string, digest string, spread string"
    for rows in ([], [(1, "http://a/b", "x", "h", "k", 1, "p", "d", "s")] * 2):  # made up for this test
        pages = spark.createDataFrame(rows, layout)
        judged = url_filter.judge_urls(pages, spark.createDataFrame([], "page_id long, bad boolean"), [], [])
        assert [(r.host, r.verdict) for r in judged.collect()] == [("a", "allow")] * len(rows)
        read = warc.read_archive(warc.write_archive(pages, new_folder(spark, "test")))
        assert [(r.key, r.record_type) for r in read.collect()] == [(1, "response")] * len(rows)


def test_pages_without_an_id_are_archived(spark):
    pages = [(None, "http://a", "same"), (7, "http://b", "same"), (None, "http://c", "own"), (None, "http://c", "own"), (None, None, None)]
    manifest = warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), new_folder(spark, "test"))
    rows = [(r.key, r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload)) for r in warc.read_archive(manifest).collect()]
    assert sorted(rows, key=str) == sorted([(None, "revisit", 7, 4, None), (7, "response", None, 4, b"same"), (None, "response", None, 3, b"own"), (None, "response", None, 3, b"own"), (None, "response", None, 0, b"")], key=str)
