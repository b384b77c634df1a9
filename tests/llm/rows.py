"""Small document tables for tests; all texts are made up."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, slot string, place string, component_id string"


def documents(spark, texts, first_id=1, sources=("a", "b", None)):
    """A document per text, with extra columns whose names operators use themselves."""
    rows = [(first_id + i, t, "en" if i % 5 else None, sources[i % len(sources)], None if t is None else len(t), "extra", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_texts():
    """Nulls, empty and blank texts, ties, other alphabets and a very long text."""
    return [None, "", " \n ", "one", "one", "Two  words", "Straße éé 東京   x\u0085y", "a\x1cb C", "word " * 30_000, None, "", "<|endoftext|> tail"]


def prose(seed, words, vocabulary=400):
    """Random words, the same for the same seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}x" for _ in range(words)]


def rows_by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


__all__ = ["DOCUMENTS", "documents", "odd_texts", "prose", "rows_by_id"]
