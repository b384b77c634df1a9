"""Conversation prefixes, benchmark passages and vector codes against brute-force versions."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from ledgerlake.llm import conversation_trie, decontamination, vector_codes
from tests.llm.rows import DOCUMENTS, documents, odd_texts, prose, rows_by_id

TURNS = "conv_id long, turn long, role string, text string, n_convs string, path string"


def slow_trie(turns, conversations=()):
    """The expected rows from lists of (conv_id, turn, role, text) and of ids."""
    said = defaultdict(list, {c: [] for c in conversations if c is not None})
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            said[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in said.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, ts in said.items():
        for depth in range(len(ts) + 1):
            members[ts[:depth]].append(c)
            if depth:
                children[ts[:depth - 1]].add(ts[:depth])
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if said[c] == node)
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found_trie(spark, turns, conversations=None):
    table = spark.createDataFrame([(*t, "extra", None) for t in turns], TURNS)
    listed = None if conversations is None else spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie.prefix_nodes(table, listed).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
    return sorted(map(tuple, found.collect()), key=str)


# Chat turns in these tests are made up.
@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_trie_matches_listing_all_prefixes(spark, ranges):
    rng = random.Random(ranges)
    turns = [(c, t, rng.choice(["user", "bot"]), "w " * rng.randrange(3)) for c in range(150) for t in range(rng.randrange(7))]
    # A third of all conversations are copies, which many ranges share.
    turns += [(c, t, "user", f"the same {t}") for c in range(200, 300) for t in range(4)]
    kept = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert found_trie(spark, turns, range(150)) == slow_trie(turns, range(150))
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)


def test_trie_of_odd_conversations(spark):
    turns = [(1, None, None, None), (1, 2, "", "x"), (2, 0, "", ""), (2, 1, None, "x"), (3, 5, "ab", "c"), (4, 5, "a", "bc"),
             (None, 0, "user", "lost"), (5, 0, "user", "long " * 30_000), (6, 0, "user", "long " * 30_000), (6, 0, "user", "long " * 30_000)]
    turns += [(7, t, "user", "again") for t in range(300)]
    assert found_trie(spark, turns, [8, 8, None, 1]) == slow_trie(turns, [8, None, 1])
    assert found_trie(spark, []) == []
    # Turns of one number have one order, whichever row comes first.
    tied = found_trie(spark, [(1, 5, "user", "x"), (1, 5, "bot", "y"), (2, 5, "bot", "y"), (2, 5, "user", "x")])
    assert [t[:4] for t in tied] == [(1, 0, None, 2), (1, 1, 1, 2), (1, 2, 1, 2)]


def slow_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def slow_hits(texts, items, window):
    windows = defaultdict(set)
    for item_id, text in items:
        words = slow_words(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i:i + size])].add("" if item_id is None else str(item_id))
    found = {}
    for doc_id, text in enumerate(texts, 1):
        words, hit, held = slow_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    held |= items_here
        found[doc_id] = (len(words), hit, sorted(held))
    return found


@pytest.mark.parametrize("words_per_block, words_per_piece", [(500_000, 10_000), (60, 12)])
def test_benchmark_hits_match_comparing_all_windows(spark, monkeypatch, words_per_block, words_per_piece):
    monkeypatch.setattr(decontamination, "WORDS_PER_PIECE", words_per_piece)
    passages = [prose(s, 30) for s in range(8)]
    items = [(i, " ".join(p)) for i, p in enumerate(passages)] + [(1, "Étude, THREE words"), (None, "one"), (9, None), (10, " -- "), (11, " ".join(passages[2])), (11, " ".join(passages[2]))]
    rng = random.Random(3)
    texts = odd_texts() + ["étude three... words", "étudethree words"]
    for s in range(30):
        part = passages[s % 8][rng.randrange(12):][:rng.randrange(5, 25)]
        texts.append(" ".join(prose(s + 50, 15)) + "\n" + ", ".join(part).upper() + "; " + " ".join(prose(s + 90, 5)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts).withColumnRenamed("slot", "items")
    marked = decontamination.benchmark_hits(docs, benchmark, words_per_block=words_per_block)
    found = rows_by_id(marked)
    expected = slow_hits(texts, items, 10)
    assert {i: (r.n_words, {k for run in r.hits for k in range(run.start, run.end)}, r["items"]) for i, r in found.items()} == expected
    assert sum(bool(hit) for _, hit, _ in expected.values()) > 15
    left = rows_by_id(decontamination.without_benchmark_passages(marked))
    for doc_id, (_, hit, _) in expected.items():
        if hit:
            assert slow_words(left[doc_id].text) == [w for i, w in enumerate(slow_words(texts[doc_id - 1])) if i not in hit]
        else:
            assert left[doc_id].text == texts[doc_id - 1]


def test_empty_tables_of_documents_and_benchmarks(spark):
    none, one = spark.createDataFrame([], DOCUMENTS), documents(spark, ["some text"])
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert decontamination.benchmark_hits(none, items).isEmpty()
    assert decontamination.benchmark_hits(one, items.where("false")).first().hits == []


def test_nearest_entries_take_the_first_of_equal_ones():
    rng = np.random.default_rng(4)
    for width in (1, 3, 4):
        parts, codebook = rng.integers(-6, 6, (5_000, width)), rng.integers(-6, 6, (20, width))
        codes, errors, taken, sums = vector_codes.nearest_entries(parts, codebook)
        distances = ((parts[:, None] - codebook) ** 2).sum(axis=2)
        assert (codes == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()
        assert taken.tolist() == np.bincount(codes, minlength=20).tolist()
        assert sums.tolist() == [parts[codes == k].sum(axis=0).tolist() for k in range(20)]


@pytest.mark.parametrize("many", [5, 400])
def test_vector_codes_match_assigning_all_parts(spark, many):
    rng = np.random.default_rng(many)
    points = rng.normal(size=(many, 8)).astype(np.float32)
    points[::3] = points[0]
    odd = [(900, None, 1), (901, [None] + [1.0] * 7, 1), (902, [float("nan")] * 8, 1), (903, [float("-inf")] * 8, None), (904, [1.0] * 4, 2), (905, [], 2)]
    rows = [(i, p.tolist(), None if i % 4 == 0 else i % 3) for i, p in enumerate(points)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumnRenamed("vec_id", "code")
    found, codebooks = vector_codes.compress_vectors(table, id_column="code", parts=4, entries=16)
    whole = np.floor(points.astype(float) * 256).astype(int).reshape(many, 4, 2)
    books = whole[:16].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        apart = ((whole[:, :, None] - books) ** 2).sum(axis=3)
        codes, errors = apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)
        for part, entry in {(p, c[p]) for c in codes.tolist() for p in range(4)} if not last else ():
            held = whole[codes[:, part] == entry, part]
            books[part, entry] = held.sum(axis=0) // len(held)
    assert codebooks.tolist() == books.tolist()
    by_label = defaultdict(int)
    for (_, _, label), error in zip(rows, errors.tolist()):
        by_label[label] += error
    expected = {i: (bytes(codes[i].tolist()), int(errors[i]), by_label[rows[i][2]]) for i in range(many)}
    found = {r.id: (None if r.code is None else bytes(r.code), r.error, r.label_error) for r in found.collect()}
    assert found == expected | {904: (None, None, by_label[2]), 905: (None, None, by_label[2])}


def test_no_vectors_have_no_codes(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress_vectors(none)[0].isEmpty()
