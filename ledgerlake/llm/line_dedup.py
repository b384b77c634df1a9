"""Removing lines that a document shares with an earlier one, by pairwise alignment.

Documents that overlap are found through the hashes of short blocks of consecutive lines: every
holder of a block is paired with the block's earliest holder, which gives one pair per holder
however many there are. A pair is aligned with patience diff, and the aligned common blocks are
deleted from the later document. Lines that are too short to tell a copy go if many documents
hold them. The earliest holder of a line never loses it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import stored

# Characters of a block of lines from which it counts as copied wherever it repeats.
LEAST_CHARS = 60
# Documents that hold a shorter line from which it is boilerplate. Fewer may share it by chance.
COMMON_DOCUMENTS = 10
_BASE = 0x9E3779B97F4A7C15


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the first place, whose second places rise too."""
    ends: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(ends, b)
        before[i] = last[at - 1] if at else -1
        ends[at:at + 1] = [b]
        last[at:at + 1] = [i]
    found, i = [], last[-1] if last else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def patience_matches(earlier: list[int], later: list[int]) -> list[tuple[int, int]]:
    """Places of equal lines that patience diff aligns, in order.

    Lines that occur once in either text are aligned first, as their longest rising sequence;
    each gap between them is matched from both ends, then aligned in the same way.
    """
    matches: list[tuple[int, int]] = []
    gaps = [(0, len(earlier), 0, len(later))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and earlier[a] == later[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and earlier[a_end - 1] == later[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        in_a, in_b = Counter(earlier[a:a_end]), Counter(later[b:b_end])
        place = {line: i for i, line in enumerate(later[b:b_end], b) if in_b[line] == 1}
        anchors = _rising([(i, place[line]) for i, line in enumerate(earlier[a:a_end], a) if in_a[line] == 1 and line in place])
        matches.extend(anchors)
        if anchors:
            starts, ends = [(a - 1, b - 1), *anchors], [*anchors, (a_end, b_end)]
            gaps.extend((i + 1, i_end, j + 1, j_end) for (i, j), (i_end, j_end) in zip(starts, ends) if i + 1 < i_end and j + 1 < j_end)
    return sorted(matches)


def longest_matches(earlier: list[int], later: list[int]) -> list[int]:
    """For every place in ``later``, how many lines up to it stand in ``earlier`` in a row.

    ``earlier`` is read into a suffix automaton, so the time grows with the lines of both texts
    however often they repeat.
    """
    steps: list[dict[int, int]] = [{}]
    shorter, length = [-1], [0]
    last = 0
    for line in earlier:
        state, at = len(steps), last
        steps.append({})
        shorter.append(0)
        length.append(length[last] + 1)
        while at >= 0 and line not in steps[at]:
            steps[at][line] = state
            at = shorter[at]
        if at >= 0:
            after = steps[at][line]
            if length[after] != length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[after]))
                shorter.append(shorter[after])
                length.append(length[at] + 1)
                shorter[after] = copy
                while at >= 0 and steps[at].get(line) == after:
                    steps[at][line] = copy
                    at = shorter[at]
                after = copy
            shorter[state] = after
        last = state
    found, at, matched = [], 0, 0
    for line in later:
        while at and line not in steps[at]:
            at = shorter[at]
            matched = length[at]
        if line in steps[at]:
            at, matched = steps[at][line], matched + 1
        found.append(matched)
    return found


def common_lines(earlier: list[int], later: list[int], sizes: list[int], least_chars: int) -> list[int]:
    """Places in ``later`` of all blocks of consecutive lines, of ``least_chars`` characters or more, that ``earlier`` holds.

    An alignment keeps the order of lines and uses each once. If it leaves lines that both texts
    hold, blocks that are repeated or moved are looked up too.
    """
    found = _aligned_lines(earlier, later, sizes, least_chars)
    left = set(range(len(later))).difference(found)
    held = set(earlier)
    if not any(sizes[i] and later[i] in held for i in left):
        return found
    copied = set(found)
    chars = [0, *accumulate(sizes)]
    start = len(later)
    # From the end, so that no place is added twice.
    for end, lines in reversed(list(enumerate(longest_matches(earlier, later), 1))):
        if chars[end] - chars[end - lines] >= least_chars and end - lines < start:
            copied.update(range(end - lines, min(end, start)))
            start = end - lines
    return sorted(copied)


def _aligned_lines(earlier: list[int], later: list[int], sizes: list[int], least_chars: int) -> list[int]:
    """Places in ``later`` of aligned blocks of consecutive lines with ``least_chars`` characters or more."""
    found: list[int] = []
    block: list[int] = []
    last = None
    for a, b in [*patience_matches(earlier, later), (-1, -1)]:
        if last is not None and (a, b) != (last[0] + 1, last[1] + 1):
            if sum(sizes[i] for i in block) >= least_chars:
                found.extend(block)
            block = []
        block.append(b)
        last = (a, b)
    return found


def block_hashes(hashes: np.ndarray, sizes: np.ndarray, least_chars: int) -> np.ndarray:
    """A hash of every shortest block of ``least_chars`` characters that starts or ends at a line.

    Each line of a longer block lies in one of these that is inside the block too, so whoever
    holds the block shares all of them.
    """
    held = np.flatnonzero(sizes > 0)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    until = np.searchsorted(ends, begins[held] + least_chars)
    since = np.searchsorted(begins, ends[held] - least_chars, side="right") - 1
    first = np.concatenate([held[until < len(sizes)], since[since >= 0]])
    last = np.concatenate([until[until < len(sizes)], held[since >= 0]])
    # Sums of hashes times rising powers; a block's sum is brought back to the power 0.
    powers, back = (np.cumprod(np.full(len(sizes), base, dtype=np.uint64)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes.view(np.uint64) * powers)])
    return np.unique((sums[last + 1] - sums[first]) * back[first]).view(np.int64)


def overlapping_pairs(lines: DataFrame, least_chars: int = LEAST_CHARS, common_documents: int = COMMON_DOCUMENTS) -> DataFrame:
    """(earlier_id, doc_id, common): every document with the earliest holders of its repeated blocks.

    ``common`` lists the hashes of short lines that ``common_documents`` or more hold, the
    earlier document first. ``lines`` has doc_id, hashes and sizes, one array element per line.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for hashes, sizes in zip(*batch.columns[1:]):
                line, size = hashes.values.to_numpy(), sizes.values.to_numpy().astype(np.int64)
                short = np.unique(line[(size > 0) & (size < least_chars)])
                blocks = block_hashes(line, size, least_chars)
                found.append((np.concatenate([short, blocks]), np.arange(len(short) + len(blocks)) < len(short)))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.asarray(batch.column(0)), [len(f[0]) for f in found])),
                pa.array(np.concatenate([f[0] for f in found]) if found else [], pa.int64()),
                pa.array(np.concatenate([f[1] for f in found]) if found else [], pa.bool_()),
            ], names=["doc_id", "hash", "short"])

    held = lines.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "hashes", "sizes").mapInArrow(keys, "doc_id long, hash long, short boolean")
    first = held.groupBy("hash", "short").agg(F.min("doc_id").alias("earlier_id"), F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("holders"))
    repeated = first.where((F.col("earlier_id") < F.col("last_id")) & (~F.col("short") | (F.col("holders") >= common_documents))).drop("last_id", "holders")
    shared = held.join(repeated, ["hash", "short"]).where("earlier_id < doc_id")
    return shared.groupBy("earlier_id", "doc_id").agg(F.collect_set(F.when(F.col("short"), F.col("hash"))).alias("common"))


def copied_lines(documents: DataFrame, least_chars: int = LEAST_CHARS, common_documents: int = COMMON_DOCUMENTS) -> DataFrame:
    """(doc_id, text_key, copied): the places, from 0, of lines copied from earlier documents."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = F.split(text, "\n", -1)
    lines = stored(documents.select(
        "doc_id", F.xxhash64(text).alias("text_key"),
        F.transform(split, lambda line: F.xxhash64(line)).alias("hashes"), F.transform(split, lambda line: F.length(F.trim(line))).alias("sizes"),
    ), "line-hashes")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copied = []
            for earlier, later, sizes, common in zip(*batch.columns[2:]):
                later, boilerplate = later.as_py(), set(common.as_py())
                copied.append(sorted({*common_lines(earlier.as_py(), later, sizes.as_py(), least_chars), *(i for i, line in enumerate(later) if line in boilerplate)}))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(copied, pa.list_(pa.int32()))], names=["doc_id", "text_key", "copied"])

    earlier = lines.select(F.col("doc_id").alias("earlier_id"), F.col("hashes").alias("earlier_hashes"))
    aligned = (
        overlapping_pairs(lines, least_chars, common_documents).join(earlier, "earlier_id").join(lines, "doc_id")
        .select("doc_id", "text_key", "earlier_hashes", "hashes", "sizes", "common").mapInArrow(align, "doc_id long, text_key long, copied array<int>")
    )
    return aligned.where(F.size("copied") > 0).groupBy("doc_id", "text_key").agg(F.array_distinct(F.flatten(F.collect_list("copied"))).alias("copied"))


def remove_copied_lines(documents: DataFrame, least_chars: int = LEAST_CHARS, common_documents: int = COMMON_DOCUMENTS) -> DataFrame:
    """``documents`` without copied lines, with the columns n_lines and n_removed added.

    A line is copied if an earlier document holds it within the same block of ``least_chars``
    characters or more, or if ``common_documents`` or more hold it; with 2, every line goes that
    an earlier document holds. The later of two documents is the one with the larger doc_id. A
    document that consists of copied lines only keeps its row, with an empty text. Null and empty texts, and rows with a
    null doc_id, stay as they are; rows that repeat a doc_id are not compared with each other,
    and each loses what its own text shares with earlier documents. Columns of ``documents``
    named like the added ones are replaced.
    """
    rest = documents.drop("n_lines", "n_removed")
    found = copied_lines(rest, least_chars, common_documents)
    same = (F.col("d.doc_id") == F.col("f.doc_id")) & (F.xxhash64(F.coalesce("d.text", F.lit(""))) == F.col("f.text_key"))
    lines, copied = F.split("d.text", "\n", -1), F.col("f.copied")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), copied)
    # The array of one element has the text split once, not once per line.
    kept = F.transform(F.array(lines), lambda all_lines: F.transform(left, lambda i: F.get(all_lines, i)))
    text = F.when(copied.isNull(), F.col("d.text")).otherwise(F.concat_ws("\n", kept[0]))
    return rest.alias("d").join(found.alias("f"), same, "left").select(
        *(text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in rest.columns),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.coalesce(F.size(copied), F.lit(0)).alias("n_removed"),
    )
