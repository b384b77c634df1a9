"""Passages that repeat across documents, found through sparse suffixes.

Of all word positions only minimisers are kept: the smallest hashed word group of every window, so
equal passages select equal positions. Suffixes that begin with the same words lie side by side in
sorted order; each is compared with the first of them, in the earliest document, and the match is
extended word by word to the left and right. That document can hold only a part of a passage.
Where a longer passage could still go unseen, every run of the least length around the position is
hashed, and compared with the earliest document that holds the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.session import stored, temporary_copy

LEAST_WORDS = 50
GROUP_WORDS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word; words are runs without ASCII white space."""
    return np.fromiter(map(xxh64_intdigest, text.split()), dtype=np.uint64)


def _rolled(hashes: np.ndarray, words: int) -> np.ndarray:
    """One hash for every run of ``words`` words."""
    count = len(hashes) - words + 1
    rolled = np.zeros(max(0, count), dtype=np.uint64)
    for i in range(words if count > 0 else 0):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * _MIX + hashes[i:i + count]
    return rolled


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every window of ``width`` values, by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def suffix_starts(hashes: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimiser positions and the hash of the words that follow each.

    A window spans ``least_words`` // 2 word groups. Any passage of ``least_words`` words holds
    a minimiser of its own first window, with the words hashed here all inside the passage.
    """
    window = least_words // 2
    following = least_words - window + 1
    if len(hashes) < least_words:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    groups = _rolled(hashes, GROUP_WORDS)
    lowest = _window_min(groups, window)
    # A group is a minimiser if it is the minimum of some window that holds it.
    padded = np.concatenate([np.zeros(window - 1, np.uint64), lowest, np.zeros(window - 1, np.uint64)])
    highest = ~_window_min(~padded, window)
    suffixes = _rolled(hashes, following)
    starts = np.flatnonzero(groups == highest)
    starts = starts[starts < len(suffixes)]
    return starts, suffixes[starts]


def whole_runs(hashes: np.ndarray, least_words: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``least_words`` words that may repeat.

    A run can only stand in another document if the suffix at the minimiser of its first window
    does; ``shared`` has the hashes of such suffixes.
    """
    starts, suffixes = suffix_starts(hashes, least_words)
    starts = starts[np.isin(suffixes, shared)]
    window = least_words // 2
    groups = _rolled(hashes, GROUP_WORDS)
    lowest, runs = _window_min(groups, window), _rolled(hashes, least_words)
    repeats = np.zeros(len(runs), dtype=bool)
    for back in range(window):
        at = starts - back
        held = (at >= 0) & (at < len(runs))
        at = at[held]
        repeats[at[lowest[at] == groups[starts[held]]]] = True
    found = np.flatnonzero(repeats)
    return found, runs[found]


def _chain_starts(places: pa.Array) -> list[tuple[int, int]]:
    """The first of each chain of places that follow each other in both documents."""
    at, other = (places.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
    order = np.lexsort((at, at - other))
    at, other = at[order], other[order]
    first = np.ones(len(at), dtype=bool)
    first[1:] = (np.diff(at) != 1) | (np.diff(other) != 1)
    return list(zip(at[first].tolist(), other[first].tolist()))


def shared_runs(later: np.ndarray, earlier: np.ndarray, places: list[tuple[int, int]], least_words: int) -> list[tuple[int, int, int]]:
    """Maximal equal runs (start in later, start in earlier, words) through the given places."""
    found: list[tuple[int, int, int]] = []
    ends: dict[int, int] = {}
    for at, other in sorted(places):
        shift = at - other
        if at < ends.get(shift, -1):
            continue
        back = min(at, other)
        differs = np.flatnonzero(later[at - back:at][::-1] != earlier[other - back:other][::-1])
        left = int(differs[0]) if differs.size else back
        ahead = min(len(later) - at, len(earlier) - other)
        differs = np.flatnonzero(later[at:at + ahead] != earlier[other:other + ahead])
        right = int(differs[0]) if differs.size else ahead
        ends[shift] = at + right
        if left + right >= least_words:
            found.append((at - left, other - left, left + right))
    return found


def _spans(array: pa.Array | None) -> np.ndarray:
    """(start, end) of passages, by start, with the furthest end so far."""
    if array is None:
        return np.zeros((2, 0), dtype=np.int64)
    spans = np.stack([np.asarray(array.field(i), dtype=np.int64) for i in range(2)])
    spans = spans[:, np.argsort(spans[0], kind="stable")]
    spans[1] = np.maximum.accumulate(spans[1])
    return spans


def _inside(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each stretch lies within one of the passages."""
    before = np.searchsorted(spans[0], starts, side="right")
    return np.append(0, spans[1])[before] >= ends


def _shared(suffixes: DataFrame) -> DataFrame:
    """The suffixes (suffix, doc_id, start) that two documents or more hold, with their earliest place (``first``).

    Places are reduced to the earliest before the shuffle, however many documents share a suffix.
    """
    groups = suffixes.groupBy("suffix").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"))
    # Stored, so that the join knows their size, and can split a suffix that many documents share.
    return suffixes.join(stored(groups.where("first.doc_id < last").drop("last"), "first-places"), "suffix")


def _compared(shared: DataFrame, texts: DataFrame, least_words: int) -> DataFrame:
    """Passages around the shared suffixes of later documents, compared with the earliest ones."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, other_id, places, text, other in zip(*batch.columns):
                runs = shared_runs(word_hashes(text.as_py()), word_hashes(other.as_py()), _chain_starts(places.values), least_words)
                rows.extend((doc_id.as_py(), at, words, other_id.as_py(), other_at) for at, other_at, words in runs)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)],
                                             names=["doc_id", "start_word", "words", "other_doc_id", "other_start_word"])

    later = shared.where("doc_id > first.doc_id").groupBy("doc_id", F.col("first.doc_id").alias("other_doc_id"))
    pairs = later.agg(F.collect_list(F.struct("start", F.col("first.start").alias("other_start"))).alias("places"))
    others = texts.select(F.col("doc_id").alias("other_doc_id"), F.col("text").alias("other_text"))
    compared = pairs.join(texts, "doc_id").join(others, "other_doc_id").select("doc_id", "other_doc_id", "places", "text", "other_text")
    return compared.mapInArrow(extend, "doc_id long, start_word long, words long, other_doc_id long, other_start_word long")


def repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of ``least_words`` words or more that an earlier document holds too.

    One row per passage and earlier document that it is compared with: doc_id, start_word,
    words, other_doc_id, other_start_word. Places count words from 0 in the whole text. A text
    held by many documents is reported once for each but the first. Documents that share no
    such passage have no rows; nor do null or short texts, rows with a null doc_id, and
    repeats within one document. ``doc_id`` must be unique.
    """
    texts = documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )

    def listed(doc_ids: pa.Array, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.asarray(doc_ids), [len(f[0]) for f in found])),
            pa.array(np.concatenate([f[0] for f in found]) if found else [], pa.int64()).cast(pa.int32()),
            pa.array(np.concatenate([f[1] for f in found]).view(np.int64) if found else [], pa.int64()),
        ], names=["doc_id", "start", "suffix"])

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield listed(batch.column(0), [suffix_starts(word_hashes(text.as_py()), least_words) for text in batch.column(1)])

    def select_unsettled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # All runs whose minimiser a suffix is start up to half of the least length before it.
        for batch in batches:
            open_ones = [np.zeros(0, dtype=np.int64)]
            for suffixes, found in zip(*batch.columns):
                starts, hashes = (np.asarray(suffixes.values.field(i)) for i in range(2))
                first = np.maximum(0, starts.astype(np.int64) - least_words // 2 + 1)
                open_ones.append(hashes[~_inside(_spans(found.values), first, starts + least_words)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(open_ones))], names=["suffix"])

    def select_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = []
            for text, suffixes, found in zip(*batch.columns[1:]):
                starts, hashes = whole_runs(word_hashes(text.as_py()), least_words, np.asarray(suffixes.values).view(np.uint64))
                # A run inside a found passage stands in an earlier document too, which speaks for it.
                new = ~_inside(_spans(found.values), starts, starts + least_words)
                runs.append((starts[new], hashes[new]))
            yield listed(batch.column(0), runs)

    # Only the suffixes that documents share are needed later, and only the texts of these documents.
    with temporary_copy(texts.mapInArrow(select, "doc_id long, start int, suffix long"), "suffixes") as suffixes:
        shared = stored(_shared(suffixes), "shared-suffixes")
    alike = stored(texts.join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), "passage-texts")
    passages = stored(_compared(shared, alike, least_words), "passages")
    found = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start_word", (F.col("start_word") + F.col("words")).alias("end_word"))).alias("found"))
    later = shared.where("doc_id > first.doc_id").groupBy("doc_id").agg(F.collect_list(F.struct("start", "suffix")).alias("suffixes"))
    unsettled = stored(later.join(found, "doc_id", "left").select("suffixes", "found").mapInArrow(select_unsettled, "suffix long").distinct(), "unsettled-suffixes")
    asked = shared.join(unsettled, "suffix", "left_semi").groupBy("doc_id").agg(F.collect_set("suffix").alias("suffixes"))
    runs = alike.join(asked.join(found, "doc_id", "left"), "doc_id").select("doc_id", "text", "suffixes", "found").mapInArrow(select_runs, "doc_id long, start int, suffix long")
    with temporary_copy(runs, "whole-runs") as whole:
        shared_whole = stored(_shared(whole), "shared-runs")
    return passages.unionByName(_compared(shared_whole, alike, least_words))
