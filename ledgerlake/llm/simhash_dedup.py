"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

A fingerprint is split into two halves of 32 bits. Two fingerprints that differ in at most t
bits differ in at most t // 2 bits on one half. The anchors of a half are the words of a
covering code of radius 1: a Hamming code on 31 bits with the last bit free. Every half is
copied to all anchors within 1 + t // 2 bits of it; the anchor nearest to either member of a
close pair is then shared by both, so comparing the members of each anchor misses no pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.components import connected_components
from ledgerlake.session import stored

HASH_SEED = 42
# Shingles whose hash bits are counted at a time.
COUNTED_AT_ONCE = 1 << 16
# Members of one anchor that a single task compares; more are dealt out in pairs of blocks.
MEMBERS_PER_BLOCK = 20_000
# Anchors with at most this many members are compared without a search.
FEW_MEMBERS = 16


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text: bit i is 1 if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=HASH_SEED), shingles), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[start:start + COUNTED_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 5) -> DataFrame:
    """(doc_id, fingerprint) of every document; a null text has no words and fingerprint 0.

    Letters A-Z are lowered and words are runs without ASCII white space, which is what the
    bytes methods ``lower`` and ``split`` do.
    """

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()], dtype="<u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("<i8"))], names=["doc_id", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(prints, "doc_id long, fingerprint long")


def _syndrome_bits() -> list[int]:
    """For each bit of the syndrome, the positions of a half that it sums up; the last position is free."""
    return [sum(1 << position for position in range(31) if (position + 1) >> bit & 1) for bit in range(5)]


def _anchor_flips(radius: int) -> list[list[int]]:
    """By syndrome: the changes of up to ``radius`` bits that turn a half into an anchor."""
    flips: list[list[int]] = [[] for _ in range(32)]
    for changed in range(radius + 1):
        for positions in combinations(range(32), changed):
            syndrome = 0
            for position in positions:
                syndrome ^= (position + 1) % 32
            flips[syndrome].append(sum(1 << position for position in positions))
    return flips


def anchors_of(fingerprint: Column, max_bits: int) -> Column:
    """All anchors near either half of a fingerprint, as an array of longs (bit 32 tells the half)."""
    table = F.expr("array(" + ", ".join("array(" + ", ".join(f"{m}L" for m in masks) + ")" for masks in _anchor_flips(1 + max_bits // 2)) + ")")

    def of_half(half: Column, number: int) -> Column:
        syndrome = sum(((F.bit_count(half.bitwiseAND(F.lit(mask))) % 2) * (1 << bit) for bit, mask in enumerate(_syndrome_bits())), F.lit(0))
        return F.transform(F.element_at(table, (syndrome + 1).cast("int")), lambda flips: half.bitwiseXOR(flips) + F.lit(number << 32))

    return F.concat(of_half(fingerprint.bitwiseAND(F.lit(0xFFFFFFFF)), 0), of_half(F.shiftrightunsigned(fingerprint, 32), 1))


def _links_of(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all close pairs of one anchor do, at most one per member."""
    left, heads, tails = np.arange(len(prints)), [], []
    while left.size:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            at = reached.pop()
            close = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            if close.any():
                found, left = left[close], left[~close]
                heads.append(np.full(found.size, nodes[at]))
                tails.append(nodes[found])
                reached.extend(found)
    return (np.concatenate(heads), np.concatenate(tails)) if heads else (nodes[:0], nodes[:0])


def close_links(members: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the nodes of fingerprints at most ``max_bits`` apart that share an anchor.

    ``members`` has (anchor, fingerprint, node). The members of a crowded anchor are cut into
    blocks and each pair of blocks is a group of its own, so no task gets them all.
    """
    crowded = members.groupBy("anchor").count().where(F.col("count") > MEMBERS_PER_BLOCK).select(
        "anchor", F.ceil(F.col("count") / MEMBERS_PER_BLOCK).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (
        members.join(crowded, "anchor", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("anchor", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint", "node")
    )
    keys = ["anchor", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in (*(b for b in batches if b.num_rows), None):
            if batch is not None:
                new = [np.asarray(batch.column(i)) for i in range(5)]
                rows = new if rest is None else [np.concatenate(x) for x in zip(rest, new)]
            elif rest is None:
                return
            else:
                rows = rest
            starts = np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in rows[:3]], axis=0)])
            # The last group may go on in the next batch.
            end = len(rows[0]) if batch is None else starts[-1]
            rest = [c[end:] for c in rows]
            bounds = np.r_[starts[starts < end], end]
            prints, nodes, sizes = rows[3][:end].view("<u8"), rows[4][:end], np.diff(bounds)
            group = np.repeat(np.arange(len(sizes)), sizes)
            heads, tails = [nodes[:0]], [nodes[:0]]
            few = sizes[group] <= FEW_MEMBERS if len(sizes) else np.zeros(0, dtype=bool)
            for step in range(1, FEW_MEMBERS):
                close = few[step:] & (group[step:] == group[:-step]) & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= max_bits)
                heads.append(nodes[:-step][close])
                tails.append(nodes[step:][close])
            for i in np.flatnonzero(sizes > FEW_MEMBERS):
                a, b = _links_of(prints[bounds[i]:bounds[i + 1]], nodes[bounds[i]:bounds[i + 1]], max_bits)
                heads.append(a)
                tails.append(b)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(heads)), pa.array(np.concatenate(tails))], names=["a", "b"])

    # A task's groups need not be whole keys of a later step, so only the order within it counts.
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, max_bits: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns (doc_id, fingerprint, component_id) for every document; component_id is the
    smallest doc_id reachable, itself included. Documents without words share fingerprint 0
    and are linked like any other. Rows with a null doc_id take part through their text, but
    never name a group unless it has no other id. Equal fingerprints are compared once.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    points = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    named = points.where(F.col("first_id").isNotNull())
    members = named.select(F.explode(anchors_of(F.col("fingerprint"), max_bits)).alias("anchor"), "fingerprint", F.col("first_id").alias("node"))
    groups = connected_components(close_links(members, max_bits))
    labelled = points.join(groups, points.first_id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")
