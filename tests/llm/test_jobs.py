"""The digests of the corpus jobs on the given tables, column by column."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from ledgerlake.llm import jobs
from tests.llm.rows import rows_by_id
from tests.llm.test_prefixes_and_benchmarks import slow_hits


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def texts_of(spark, tables_dir):
    return {r.doc_id: r.text for r in jobs.documents_of(spark, tables_dir).select("doc_id", "text").collect()}


# The smallest tables hold no secrets.
@pytest.mark.parametrize("tables_dir", ["medium_dir", "odd_dir"], indirect=True)
def test_leaked_secrets(spark, tables_dir):
    forms = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32),
    }
    texts = texts_of(spark, tables_dir)
    found = rows_by_id(jobs.leaked_secrets(spark, tables_dir))
    assert found.keys() == texts.keys()
    total = 0
    for doc_id, text in texts.items():
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, (form, group, least)) in enumerate(forms.items())
            for m in re.finditer(form, text or "", re.ASCII) if len(m[group]) >= least
        ]
        listed = [name for *_, name in sorted(spans)]
        counts = [sum(order == i for _, order, _ in spans) for i in range(3)]
        row = found[doc_id]
        assert [row.n_assign, row.n_access, row.n_hex, row.base_sha256] == [*counts, hashlib.sha256(",".join(listed).encode()).hexdigest()]
        assert [s for s in row.spans.split(",") if s and not s.startswith("random")] == listed
        total += len(spans)
    assert total


def test_document_languages(spark, tables_dir):
    docs = rows_by_id(jobs.documents_of(spark, tables_dir))
    found = rows_by_id(jobs.document_languages(spark, tables_dir))
    assert found.keys() == docs.keys()
    known = {d.lang for d in docs.values() if d.lang is not None}
    for doc_id, row in found.items():
        text = docs[doc_id].text
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1) and 0 <= row.score <= 1
        assert row.lang_pred in known if any(c.isalpha() for c in text or "") else row.lang_pred == "und"


def test_exact_copies(spark, tables_dir):
    texts = texts_of(spark, tables_dir)
    holders = defaultdict(list)
    for doc_id, text in texts.items():
        holders[text or ""].append(doc_id)
    found = rows_by_id(jobs.exact_copies(spark, tables_dir))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        group, row = holders[text or ""], found[doc_id]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (max(group), len(group), doc_id == max(group), digest)


def test_near_copies(spark, tables_dir):
    def fingerprint(text):
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", lowered) if w]
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        bits = [int(((hashes >> np.uint64(b)) & np.uint64(1)).sum()) * 2 > len(hashes) for b in range(64)]
        return sum(1 << b for b, held in enumerate(bits) if held)

    prints = {doc_id: fingerprint(text) for doc_id, text in texts_of(spark, tables_dir).items()}
    component = {}
    for doc_id in sorted(prints):
        if doc_id in component:
            continue
        component[doc_id], reached = doc_id, [doc_id]
        while reached:
            here = prints[reached.pop()]
            near = [other for other, bits in prints.items() if other not in component and (bits ^ here).bit_count() <= 3]
            component.update(dict.fromkeys(near, doc_id))
            reached += near
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_copies(spark, tables_dir).collect()}
    assert found == {doc_id: (f"{bits:016x}", component[doc_id]) for doc_id, bits in prints.items()}


def test_packed_sequences(spark, tables_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    reader = Tokenizer.from_file(jobs.tokenizer_path())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in jobs.packed_sequences(spark, tables_dir).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    texts = texts_of(spark, tables_dir)
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array([*reader.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in sorted(pieces[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for held in sequences.values():
        ends = np.cumsum([0, *(p.length for p in sorted(held, key=lambda p: p.offset))])
        assert sorted(p.offset for p in held) == ends[:-1].tolist() and ends[-1] <= 4096


def test_similar_vectors(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").collect()
    usable = {r.vec_id: np.array(r.embedding, float) for r in rows if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    ids = np.array(sorted(usable))
    vectors = np.stack([usable[i] for i in ids])
    found = defaultdict(list)
    for r in jobs.similar_vectors(spark, tables_dir).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r)
    assert found.keys() == {i for i in ids if i % 20 == 0}
    hits = 0
    for query, near in found.items():
        scores = vectors @ usable[query]
        best = [i for i in ids[np.lexsort((ids, -scores))] if i != query][:20]
        hits += len({r.vec_id for r in near} & set(best))
        assert [r.rank for r in near] == list(range(1, len(best) + 1))
        assert np.allclose([r.score for r in near], [usable[r.vec_id] @ usable[query] for r in near], rtol=1e-12, atol=1e-12)
        assert [(-r.score, r.vec_id) for r in near] == sorted((-r.score, r.vec_id) for r in near)
    assert hits >= 0.9 * sum(map(len, found.values()))


def test_benchmark_contamination(spark, tables_dir):
    docs = [tuple(r) for r in jobs.documents_of(spark, tables_dir).select("doc_id", "text").orderBy("doc_id").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text").collect()]
    expected = slow_hits([text for _, text in docs], items, 10)
    found = rows_by_id(jobs.benchmark_contamination(spark, tables_dir))
    assert len(found) == len(docs)
    for place, (doc_id, _) in enumerate(docs, 1):
        n_words, hit, held = expected[place]
        assert tuple(found[doc_id]) == (doc_id, n_words, len(hit), len(held), hashlib.sha256(",".join(held).encode()).hexdigest(), bool(hit))


def test_compressed_vectors(spark, tables_dir):
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").collect()
    usable = {r.vec_id: r for r in rows if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)}
    ids = sorted(usable)
    parts = np.floor(np.array([usable[i].embedding for i in ids], dtype=float) * 256).astype(int).reshape(len(ids), 16, -1)
    books = parts[:64].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        apart = ((parts[:, :, None] - books) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        for part, entry in np.ndindex(*books.shape[:2]) if not last else ():
            if (held := parts[codes[:, part] == entry, part]).size:
                books[part, entry] = held.sum(axis=0) // len(held)
    errors = dict(zip(ids, apart.min(axis=2).sum(axis=1).tolist()))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    found = rows_by_id(jobs.compressed_vectors(spark, tables_dir), "vec_id")
    assert found.keys() == usable.keys()
    for i, code in zip(ids, codes.tolist()):
        label_error = sum(e for j, e in errors.items() if usable[j].label == usable[i].label)
        assert tuple(found[i]) == (i, bytes(code).hex(), errors[i], label_error, digest)
