"""Packing documents into training sequences by their binary lengths.

A document's token count is written as a sum of the longest length and powers of two, and the
document is cut into pieces of those lengths. Every piece fills a sequence of its own length, so
no sequence crosses documents and none is padded; batches are formed from sequences of equal
length.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tokens import encoder

LONGEST = 4096
END_OF_TEXT = 2
# Bytes of ids that a task hands on at a time.
BYTES_AT_ONCE = 8 << 20

PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long"


def binary_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, none over ``longest``, that sum up to ``tokens``, in falling order."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(
    documents: DataFrame, tokenizer_path: str, longest: int = LONGEST, end_id: int = END_OF_TEXT, carried: tuple[str, ...] = ()
) -> DataFrame:
    """One row per piece: doc_id, start, length, tokens, doc_tokens, sequence_id, offset.

    ``tokens`` holds the ids as little-endian unsigned 32-bit numbers; each document ends with
    ``end_id``, so an empty or null text is a single piece of length 1. ``longest`` must be a
    power of two. A piece is a whole sequence: offset is 0 and sequence_id is its own. Rows that
    repeat a document are packed each for itself. ``length`` is the bucket to batch by. The
    whole numbers in the columns ``carried`` are repeated on every piece of their document.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text, *others in zip(batch.column(0).to_pylist(), batch.column(1), *(c.to_pylist() for c in batch.columns[2:])):
                ids = encode(text.as_py() or b"") + end
                start = 0
                for length in binary_lengths(len(ids) // 4, longest):
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, *others))
                    start += length
                held += len(ids)
                if held >= BYTES_AT_ONCE:
                    yield packed(rows)
                    rows, held = [], 0
        yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), *(pa.int64() for _ in carried))
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "start", "length", "tokens", "doc_tokens", *carried])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), *(F.col(c).cast("long") for c in carried))
    return texts.mapInArrow(pieces, ", ".join([PIECES, *(f"`{c}` long" for c in carried)])).withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_length_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences to one folder per length, to be batched from."""
    pieces.write.partitionBy("length").parquet(path)
