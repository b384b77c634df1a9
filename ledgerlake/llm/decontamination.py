"""Finding and removing benchmark texts in training documents.

Every run of ``window`` words of a benchmark item goes into a hash set that travels to all tasks.
A task hashes the windows of its documents, and the few whose hash is in the set are compared word
by word. Words are runs of letters and digits, with A-Z lowered; bytes beyond ASCII count as letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.session import stored

WINDOW = 10
# Benchmark words that are broadcast at a time, and those of a long item that stay together.
WORDS_PER_BLOCK = 500_000
WORDS_PER_PIECE = 10_000
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_WORD = re.compile(rb"[^ ]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for every run of ``size`` word numbers."""
    count = len(ids) - size + 1
    hashes = np.zeros(max(0, count), dtype=np.uint64)
    for i in range(size if count > 0 else 0):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _MIX + ids[i:i + count]
    return hashes


class WindowSet:
    """All windows of some benchmark items, each with the items that hold it."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.holders: dict[int, dict[bytes, set[str]]] = {}
        for item_id, text in items:
            words = text.split()
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], dtype=np.uint64)
            size = min(window, len(words))
            held = self.holders.setdefault(size, {})
            for i in range(len(words) - size + 1):
                held.setdefault(ids[i:i + size].tobytes(), set()).add(item_id)
        # Per size of window, a table of the leading hash bits that occur.
        self.bits = max(16, sum(map(len, self.holders.values())).bit_length() + 6)
        self.known = {size: np.zeros(1 << self.bits, dtype=bool) for size in self.holders}
        for size, held in self.holders.items():
            ids = np.frombuffer(b"".join(held), dtype=np.uint64).reshape(-1, size)
            self.known[size][self._slots(np.concatenate([_window_hashes(row, size) for row in ids]))] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, words: list[bytes], hit: np.ndarray, items: set[str]) -> None:
        """Mark the words inside a window of the set, and add the items that hold one."""
        number = self.numbers.get
        ids = np.array([number(w, 0) for w in words], dtype=np.uint64)
        for size, held in self.holders.items():
            for i in np.flatnonzero(self.known[size][self._slots(_window_hashes(ids, size))]).tolist():
                holders = held.get(ids[i:i + size].tobytes())
                if holders:
                    hit[i:i + size] = True
                    items |= holders


def _pieces(benchmark: DataFrame, id_column: str, window: int) -> DataFrame:
    """(item_id, words, n_words): the items' words, long items in overlapping pieces with all their windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = words_of(text)
                for start in range(0, max(len(words) - window + 1, min(1, len(words))), WORDS_PER_PIECE):
                    piece = words[start:start + WORDS_PER_PIECE + window - 1]
                    rows.append((item_id, b" ".join(piece), len(piece)))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 3, (pa.string(), pa.binary(), pa.int64()))],
                                             names=["item_id", "words", "n_words"])

    texts = benchmark.where(F.col("text").isNotNull()).select(F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.col("text").cast("binary"))
    return texts.mapInArrow(cut, "item_id string, words binary, n_words long").distinct()


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_column: str = "item_id", words_per_block: int = WORDS_PER_BLOCK) -> DataFrame:
    """``documents`` with n_words, hits and items added; columns of these names are replaced.

    ``hits`` are the runs of words, as (start, end) with the end left out, that lie inside an
    occurrence of ``window`` consecutive words of an item; an item of fewer words counts as one
    window. ``items`` are the ids of the items found, as sorted texts without repeats; a null id is
    an empty text. Null texts have no words, neither have items without letters or digits.

    A benchmark of over ``words_per_block`` words is searched for in blocks of about that size, each
    in a pass of its own over the documents, so the set in a task's memory stays bounded.
    """
    pieces = stored(_pieces(benchmark, id_column, window), "benchmark-words")
    blocks = max(1, -(-(pieces.agg(F.sum("n_words")).first()[0] or 0) // words_per_block))
    in_block = F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks))
    added = StructType.fromDDL("n_words long, hits array<struct<start:int,end:int>>, items array<string>")
    marked = documents.drop(*added.fieldNames()).withColumns({f.name: F.lit(None).cast(f.dataType) for f in added.fields})
    columns = marked.columns
    # A name longer than any other cannot clash.
    spare = "_" * (1 + max(map(len, columns)))
    for block in range(blocks):
        items = [(row["item_id"], bytes(row["words"])) for row in pieces.where(in_block == block).select("item_id", "words").collect()]
        windows = documents.sparkSession.sparkContext.broadcast(WindowSet(items, window))

        def scan(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for text, hits, items in zip(batch.column(batch.num_columns - 1), *(c.to_pylist() for c in batch.columns[-3:-1])):
                    words = words_of(text.as_py() or b"")
                    hit, found = np.zeros(len(words) + 2, dtype=bool), set(items or ())
                    for run in hits or ():
                        hit[run["start"] + 1:run["end"] + 1] = True
                    windows.value.find(words, hit[1:-1], found)
                    edges = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
                    rows.append((len(words), [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])], sorted(found)))
                kinds = (pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.list_(pa.string()))
                results = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 3, kinds)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-4], *results], names=columns)

        marked = marked.withColumn(spare, F.col("text").cast("binary")).mapInArrow(scan, marked.schema)
        if block + 1 < blocks:
            marked = stored(marked, "benchmark-hits")
    return marked


def without_benchmark_passages(marked: DataFrame) -> DataFrame:
    """The documents of :func:`benchmark_hits` with each run of hit words, and all between them, cut out of ``text``.

    Documents without hits, null texts among them, stay as they are. To drop whole documents
    instead, keep the rows whose ``hits`` are empty.
    """
    names = marked.columns
    text_at, hits_at = names.index("text"), names.index("hits")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = []
            for text, hits in zip(batch.column(text_at), batch.column(hits_at).to_pylist()):
                whole = text.as_py()
                if hits:
                    data = whole.encode()
                    words = [m.span() for m in _WORD.finditer(data.translate(_FOLD))]
                    kept, at = [], 0
                    for run in hits:
                        kept.append(data[at:words[run["start"]][0]])
                        at = words[run["end"] - 1][1]
                    whole = b"".join([*kept, data[at:]]).decode()
                left.append(whole)
            columns = list(batch.columns)
            columns[text_at] = pa.array(left, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return marked.mapInArrow(cut, marked.schema)
