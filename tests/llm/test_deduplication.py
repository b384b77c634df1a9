"""Exact, near, line and passage duplicates against brute-force versions."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlake.llm import components, exact_dedup, line_dedup, repeated_passages, simhash_dedup
from tests.llm.rows import DOCUMENTS, documents, odd_texts, prose, rows_by_id


@pytest.mark.parametrize("key_bits, capacity", [(64, 100_000), (64, 2), (2, 2), (1, 100)])
def test_exact_duplicates_match_grouping_by_text(spark, key_bits, capacity):
    texts = odd_texts() + [f"t{i % 7}" for i in range(30)]
    found = rows_by_id(exact_dedup.exact_duplicates(documents(spark, texts), key_bits, capacity))
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts, 1):
        groups[text or ""].append(doc_id)
    assert len(found) == len(texts)
    for text, members in groups.items():
        for doc_id in members:
            row = found[doc_id]
            assert (row.keep_id, row.group_size, row.kept) == (max(members), len(members), doc_id == max(members))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_one_of_several_equal_rows_stays(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "ROWS_AT_ONCE", 3)
    rows = [(5, "x")] * 6 + [(3, "x"), (None, "x"), (None, "y"), (None, "y"), (7, "z")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows) and sorted((r.keep_id or 0, r.doc_id or 0, r.group_size) for r in found if r.kept) == [(0, 0, 2), (5, 5, 8), (7, 7, 1)]


def test_directory_splits_only_overfull_buckets(spark):
    # Seven keys begin with 0000 and one with 1.
    entries = spark.createDataFrame([(k,) for k in [*range(7), 0b10000000]], "key long")
    directory, depth = exact_dedup.bucket_directory(entries, 8, 4)
    slots = {r.slot: r.local_depth for r in directory.collect()}
    assert depth == 6 and slots == {0: 6, 1: 6, 0b100000: 1}


def test_empty_tables_have_empty_results(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert exact_dedup.exact_duplicates(none).isEmpty()
    assert simhash_dedup.near_duplicates(none).isEmpty()
    assert line_dedup.remove_copied_lines(none).isEmpty()
    assert repeated_passages.repeated_passages(none).isEmpty()


def test_components_reach_the_smallest_node(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 60), (60, 60), (50, 60), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50, 70: 50}


def slow_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_comparing_all_pairs(spark):
    base = prose(1, 300)
    texts = odd_texts() + [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 300, 6)] + [" ".join(prose(s, 40)) for s in range(2, 20)]
    found = rows_by_id(simhash_dedup.near_duplicates(documents(spark, texts), 3, 3))
    prints = np.array([slow_fingerprint(t, 3) for t in texts], dtype=np.uint64)
    group = np.arange(1, len(texts) + 1)
    for _ in texts:
        for i in range(len(texts)):
            near = np.bitwise_count(prints ^ prints[i]) <= 3
            group[near] = group[near].min()
    assert [found[i].fingerprint & (1 << 64) - 1 for i in range(1, len(texts) + 1)] == prints.tolist()
    assert [found[i].component_id for i in range(1, len(texts) + 1)] == group.tolist()


@pytest.mark.parametrize("max_bits", [1, 3, 5])
def test_close_fingerprints_share_an_anchor(spark, max_bits, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "MEMBERS_PER_BLOCK", 5)
    rng = np.random.default_rng(max_bits)
    rows = []
    for pair in range(60):
        a = int(rng.integers(0, 1 << 64, dtype=np.uint64))
        b = a
        for bit in rng.choice(64, max_bits, replace=False):
            b ^= 1 << int(bit)
        rows += [(2 * pair, a), (2 * pair + 1, b)]
    signed = [(node, p - (1 << 64) if p >> 63 else p) for node, p in rows]
    points = spark.createDataFrame(signed, "node long, fingerprint long")
    members = points.selectExpr("*").withColumn("anchor", simhash_dedup.F.explode(simhash_dedup.anchors_of(points.fingerprint, max_bits)))
    links = {tuple(sorted((r.a, r.b))) for r in simhash_dedup.close_links(members, max_bits).collect()}
    assert links == {(2 * pair, 2 * pair + 1) for pair in range(60)}


def test_a_crowded_anchor_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "MEMBERS_PER_BLOCK", 8)
    members = spark.createDataFrame([(7, i, i) for i in range(64)], "anchor long, fingerprint long, node long")
    groups = components.connected_components(simhash_dedup.close_links(members, 1))
    assert {(r.node, r.component) for r in groups.collect()} == {(i, 0) for i in range(64)}


LINE = "a line that is long enough to count as copied text, number {}, with some more words"


def test_copied_lines_leave_the_later_document(spark):
    a, b, c, d = (LINE.format(i) for i in range(4))
    texts = [f"{a}\n{b}\nshort", f"new\n{a}\n{b}\nshort\nend", f"{a}\n{b}\nshort", f"{c}\nshort\n{d}", f"short\n{d}\n{c}", None, "", "short"]
    found = rows_by_id(line_dedup.remove_copied_lines(documents(spark, texts)))
    assert [found[i].text for i in (1, 2, 3, 4)] == [texts[0], "new\nend", "", texts[3]]
    # Copied lines go in whatever order they stand.
    assert (found[5].text, found[5].n_removed, found[5].slot) == ("", 3, "extra")
    assert [found[i].text for i in (6, 7, 8)] == [None, "", "short"]


def test_repeated_and_moved_blocks_are_removed(spark):
    a, b, c = (LINE.format(i) for i in range(3))
    texts = [f"{a}\n{b}\n{a}\n{c}", f"new\n{a}\nown\n{a}\nend", f"{c}\nx\n{b}\ny\n{a}\nz\n{b}"]
    found = rows_by_id(line_dedup.remove_copied_lines(documents(spark, texts)))
    assert [found[i].text for i in (1, 2, 3)] == [texts[0], "new\nown\nend", "x\ny\nz"]


def test_short_lines_go_if_many_documents_hold_them(spark):
    texts = [f"own {i}\nShare this page\n" + ("rare" if i < 3 else f"other {i}") for i in range(12)]
    found = rows_by_id(line_dedup.remove_copied_lines(documents(spark, texts)))
    assert [found[i + 1].text for i in range(12)] == [texts[0], *(t.replace("Share this page\n", "") for t in texts[1:])]
    found = rows_by_id(line_dedup.remove_copied_lines(documents(spark, texts), common_documents=2))
    assert [found[i + 1].text for i in range(4)] == [texts[0], "own 1", "own 2", "own 3\nother 3"]


def test_every_copied_block_of_short_lines_is_removed(spark):
    rng = np.random.default_rng(5)
    lines = [f"short line {i} " + "x" * (i % 30) if i % 9 else "" for i in range(40)]
    texts = [[lines[n] for start in rng.integers(0, 36, 4) for n in range(start, start + rng.integers(1, 5))] for _ in range(40)]
    left = line_dedup.copied_lines(documents(spark, ["\n".join(t) for t in texts]), 60).collect()
    found = defaultdict(set, {r.doc_id: set(r.copied) for r in left})
    holders = defaultdict(set)
    for doc_id, text in enumerate(texts, 1):
        for line in filter(None, text):
            holders[line].add(doc_id)
    seen = set()
    for doc_id, text in enumerate(texts, 1):
        blocks = {(i, j): tuple(text[i:j]) for i in range(len(text)) for j in range(i + 1, len(text) + 1)}
        copied = {k for (i, j), block in blocks.items() if block in seen and sum(len(x.strip()) for x in block) >= 60 for k in range(i, j)}
        copied |= {k for k, line in enumerate(text) if len(holders[line]) >= 10 and min(holders[line]) < doc_id}
        assert {k for k in found[doc_id] if text[k]} == {k for k in copied if text[k]}
        seen.update(blocks.values())


def test_a_text_of_many_lines_loses_its_copied_half(spark):
    copied, own = ("\n".join(f"{LINE.format(i)} {kind}" for i in range(20_000)) for kind in ("copied", "own"))
    found = rows_by_id(line_dedup.remove_copied_lines(documents(spark, [copied, f"{own}\n{copied}"])))
    assert (found[1].text, found[2].text, found[2].n_removed) == (copied, own, 20_000)


def test_every_line_survives_in_its_earliest_document(spark):
    rng = np.random.default_rng(3)
    texts = ["\n".join(LINE.format(n) for n in rng.integers(0, 40, rng.integers(1, 12))) for _ in range(60)]
    found = rows_by_id(line_dedup.remove_copied_lines(documents(spark, texts)))
    assert {x for t in texts for x in t.split("\n")} == {x for r in found.values() for x in r.text.split("\n") if x}
    assert sum(r.n_removed for r in found.values()) > 100


def test_patience_matches_rise_and_are_equal():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = rng.integers(0, 12, 15).tolist(), rng.integers(0, 12, 15).tolist()
        matches = line_dedup.patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in matches)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(matches, matches[1:]))
    assert line_dedup.patience_matches([1, 2, 3, 4], [9, 2, 3, 8]) == [(1, 1), (2, 2)]


def test_planted_passages_are_found_and_clean_documents_left_alone(spark):
    passage = prose(99, 55, 10**6)
    texts = [" ".join(prose(s, 60, 10**6) + (passage if s % 2 else []) + prose(s + 500, 70, 10**6)) for s in range(40)]
    found = repeated_passages.repeated_passages(documents(spark, texts + odd_texts()[:8])).collect()
    assert {r.doc_id for r in found} | {r.other_doc_id for r in found} == set(range(2, 41, 2))
    assert {r.doc_id for r in found} == set(range(4, 41, 2))
    assert {(r.start_word, r.words, r.other_start_word) for r in found} == {(60, 55, 60)}


def test_shorter_passages_are_not_reported(spark):
    passage = prose(98, 49, 10**6)
    texts = [" ".join(prose(s, 30, 10**6) + passage + prose(s + 500, 30, 10**6)) for s in range(6)]
    assert repeated_passages.repeated_passages(documents(spark, texts)).isEmpty()


def test_a_passage_is_found_although_a_nearer_document_holds_a_part(spark):
    passage = prose(97, 60, 10**6)
    middles = [passage, passage[:45], passage[15:], passage[8:52], passage]
    texts = [" ".join(prose(s, 40, 10**6) + middle + prose(s + 500, 40, 10**6)) for s, middle in enumerate(middles)]
    found = repeated_passages.repeated_passages(documents(spark, texts)).collect()
    assert [(r.doc_id, r.start_word, r.words, r.other_doc_id, r.other_start_word) for r in found] == [(5, 40, 60, 1, 40)]


def test_every_word_of_a_repeated_passage_is_covered(spark):
    rng = np.random.default_rng(8)
    source = prose(96, 400, 10**6)
    texts = []
    for s in range(80):
        words = prose(s, 5, 10**6)
        for at, size in zip(rng.integers(0, 300, 4), rng.integers(20, 90, 4)):
            words += source[at:at + size] + prose(int(at) + 1_000 * s, 3, 10**6)
        texts.append(" ".join(words))
    covered = defaultdict(set)
    for r in repeated_passages.repeated_passages(documents(spark, texts)).collect():
        covered[r.doc_id].update(range(r.start_word, r.start_word + r.words))
    seen, expected = set(), defaultdict(set)
    for doc_id, text in enumerate(texts, 1):
        words = text.split()
        runs = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        for i, run in enumerate(runs):
            if run in seen:
                expected[doc_id].update(range(i, i + 50))
        seen.update(runs)
    assert len(expected) > 40 and covered == expected
