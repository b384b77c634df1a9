r"""Secrets in texts: known forms by pattern, unknown ones by the entropy of a sliding window.

Everything is a column expression, so a scan is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms in the order in which equal starts are listed: name, pattern, the group whose
# length counts, and its least length.
KNOWN_FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
# Strings without spaces that may hold a key of unknown form.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Runs of letters and digits within them: a key behind a name and a sign is judged for itself.
RUN = r"[A-Za-z0-9]{20,}"
SIGN = r"[+/_=-]"
WINDOW = 20
# Windows' lengths in a piece of a long candidate.
PIECE_WINDOWS = 10
# The first class that a candidate matches as a whole gives the entropy, in bits a character,
# from which a window of it counts as random. The last class takes all that the others leave.
ENTROPY_CLASSES = [
    (r"[0-9]+", 3.2),
    (r"[0-9a-f]+|[0-9A-F]+", 3.0),
    (r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]+", 3.6),
    (r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+", 3.8),
    (r".+", 4.0),
]
# Candidates that are known to be harmless: placeholders, and runs of the alphabet or of digits.
ALLOWED = [r"(?i)example|sample|placeholder|changeme|your[_-]?(api[_-]?)?key", r"(?i)abcdefgh|0123456789"]
# Sizes of matches that are summed up in one go.
SUMMED_AT_ONCE = 100
# Spans of a group that is looked through as one.
SEARCHED_AT_ONCE = 50
SPANS = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"


def _sums_before(sizes: Column) -> Column:
    """For every element, the sum of those before it.

    An aggregate copies the array that it builds at every step, so sums are built within groups
    first and over the groups after that.
    """

    def running(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0)), lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n))

    count = F.ceil(F.size(sizes) / SUMMED_AT_ONCE).cast("int")
    groups = F.transform(F.sequence(F.lit(0), count), lambda g: running(F.slice(sizes, g * SUMMED_AT_ONCE + 1, F.lit(SUMMED_AT_ONCE))))
    starts = running(F.transform(groups, lambda sums: F.element_at(sums, -1)))
    shifted = F.transform(F.arrays_zip(groups.alias("sums"), F.slice(starts, F.lit(1), count + 1).alias("start")), lambda g: F.transform(
        F.slice(g["sums"], F.lit(1), F.size(g["sums"]) - 1), lambda n: n + g["start"]
    ))
    return F.flatten(shifted)


def _spans(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans of leftmost non-overlapping matches whose ``group`` has ``least`` characters or more."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    # What lies before each match; the last part, behind all matches, has none.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), counted.alias("counted"))
    matches = F.filter(parts, lambda m: m["whole"].isNotNull())

    def spans(found: Column) -> Column:
        before = _sums_before(F.transform(found, lambda m: F.length(m["gap"]) + F.length(m["whole"])))
        long_enough = F.filter(F.arrays_zip(found.alias("match"), before.alias("before")), lambda m: F.length(m["match"]["counted"]) >= least)
        return F.transform(long_enough, lambda m: F.struct(
            (m["before"] + F.length(m["match"]["gap"])).alias("start"), F.lit(order).alias("order"),
            (m["before"] + F.length(m["match"]["gap"]) + F.length(m["match"]["whole"])).alias("end"),
            F.lit(kind).alias("kind"), m["match"]["whole"].alias("value"),
        ))

    # The array of one element has the matches found once and read several times.
    return F.when(text.rlike(pattern), F.transform(F.array(matches), spans)[0]).otherwise(F.from_json(F.lit("[]"), SPANS))


def random_part(value: Column, window: int, threshold: Column) -> Column:
    """Struct (first, last) of the characters of ``value`` covered by windows of high entropy; nulls if none.

    A window's entropy is log2(w) - S / w, where S sums n log2 n over the counts n of its
    characters. As the window moves by one character, S changes only by the terms of the
    character that leaves and the one that enters. Long values are cut into pieces that overlap
    by a window less one character, so the time grows with the length and not with its square.
    ``threshold`` is read at every window: give a column or field, not a computation.
    """
    piece_length = PIECE_WINDOWS * window
    pieces = F.regexp_extract_all(value, F.lit(f"(?s)(?=(.{{1,{piece_length + window - 1}}})).{{1,{piece_length}}}"), F.lit(1))

    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def count_of(char: Column, part: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def counts(piece: Column, i: Column) -> Column:
        leaving, entering = F.substring(piece, i - window, F.lit(1)), F.substring(piece, i, F.lit(1))
        before = F.substring(piece, i - window, F.lit(window))
        within = F.substring(piece, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)))
        return F.struct(i.alias("i"), F.when(i > window, count_of(leaving, before)).alias("left"), count_of(entering, within).alias("entered"))

    def change(n: Column) -> Column:
        gone = F.when(n["left"].isNotNull(), term(n["left"] - 1) - term(n["left"])).otherwise(F.lit(0.0))
        return F.struct(n["i"].alias("i"), (term(n["entered"] + 1) - term(n["entered"]) + gone).alias("by"))

    def step(state: Column, n: Column) -> Column:
        total = state["total"] + n["by"]
        high = (n["i"] >= window) & (F.lit(math.log2(window)) - total / window >= threshold)
        return F.struct(
            total.alias("total"),
            F.when(high & state["first"].isNull(), n["i"] - window).otherwise(state["first"]).alias("first"),
            F.when(high, n["i"]).otherwise(state["last"]).alias("last"),
        )

    def part_of(piece: Column, number: Column) -> Column:
        start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
        changes = F.transform(F.transform(F.sequence(F.lit(1), F.length(piece)), lambda i: counts(piece, i)), change)
        return F.aggregate(changes, start, step, lambda end: F.struct(
            (end["first"] + number * piece_length).alias("first"), (end["last"] + number * piece_length).alias("last")
        ))

    return F.aggregate(
        F.transform(pieces, part_of), F.struct(F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last")),
        lambda whole, part: F.struct(F.coalesce(whole["first"], part["first"]).alias("first"), F.coalesce(part["last"], whole["last"]).alias("last")),
    )


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _grouped(spans: Column) -> Column:
    """Sorted spans in groups of neighbours, each with its start and end.

    Looking for the spans at a place then reads the groups and the spans of a few of them, not all spans.
    """
    groups = F.transform(F.sequence(F.lit(0), F.floor(F.size(spans) / SEARCHED_AT_ONCE).cast("int")), lambda g: F.slice(spans, g * SEARCHED_AT_ONCE + 1, F.lit(SEARCHED_AT_ONCE)))
    return F.transform(F.filter(groups, lambda g: F.size(g) > 0), lambda g: F.struct(
        g[0]["start"].alias("start"), F.array_max(F.transform(g, lambda span: span["end"])).alias("end"), g.alias("spans"),
    ))


def _at(span: Column, groups: Column) -> Column:
    """The spans of ``groups`` that overlap ``span``, in order."""
    return F.flatten(F.transform(F.filter(groups, lambda g: _overlap(g, span)), lambda g: F.filter(g["spans"], lambda other: _overlap(other, span))))


def _uncovered(span: Column, known: Column) -> Column:
    """The parts of ``span`` outside all ``known`` spans that are long enough to hold a key."""
    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")

    def part(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def step(state: Column, k: Column) -> Column:
        parts = F.when(k["start"] > state["at"], F.array_append(state["parts"], part(state["at"], k["start"]))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], k["end"]).alias("at"), parts.alias("parts"))

    parts = F.aggregate(_at(span, known), F.struct(span["start"].alias("at"), none.alias("parts")), step, lambda end: F.array_append(end["parts"], part(end["at"], span["end"])))
    return F.transform(F.filter(parts, lambda p: p["end"] - p["start"] >= WINDOW), lambda p: F.struct(
        p["start"].alias("start"), span["order"].alias("order"), p["end"].alias("end"), span["kind"].alias("kind"),
        F.substring(span["value"], p["start"] - span["start"] + 1, p["end"] - p["start"]).alias("value"),
    ))


def _random_spans(text: Column, known: Column, order: int, allowed: list[str], pattern: str, needed: str) -> Column:
    """Spans of kind ``random``: the parts of strings of ``pattern`` with a ``needed`` character that look drawn at random."""

    def judged(span: Column) -> Column:
        threshold = F.coalesce(*(F.when(span["value"].rlike(f"^(?:{form})$"), F.lit(bits)) for form, bits in ENTROPY_CLASSES))
        suppressed = ~span["value"].rlike(needed)
        for form in allowed:
            suppressed = suppressed | span["value"].rlike(form)
        return F.struct(span.alias("span"), F.when(~suppressed, threshold).alias("threshold"))

    # Such a string is a known form as a whole.
    strings = F.filter(_spans(text, "random", order, pattern, 0, WINDOW), lambda span: ~span["value"].rlike("^[0-9a-f]{32,}$"))
    # Each step is a transform of its own, so that what it computes is computed once per candidate.
    parts = F.flatten(F.transform(strings, lambda span: _uncovered(span, known)))
    candidates = F.filter(F.transform(parts, judged), lambda c: c["threshold"].isNotNull())
    found = F.transform(candidates, lambda c: F.struct(c["span"].alias("span"), random_part(c["span"]["value"], WINDOW, c["threshold"]).alias("part")))
    return F.transform(F.filter(found, lambda f: f["part"]["first"].isNotNull()), lambda f: F.struct(
        (f["span"]["start"] + f["part"]["first"]).alias("start"), f["span"]["order"].alias("order"),
        (f["span"]["start"] + f["part"]["last"]).alias("end"), f["span"]["kind"].alias("kind"), f["span"]["value"].alias("value"),
    ))


def _joined_spans(runs: Column, wholes: Column) -> Column:
    """``wholes``, each widened by the ``runs`` that it overlaps, and the other runs; both are grouped."""

    def widened(whole: Column) -> Column:
        inside = _at(whole, runs)
        return F.struct(
            F.least(whole["start"], F.array_min(F.transform(inside, lambda r: r["start"]))).alias("start"), whole["order"].alias("order"),
            F.greatest(whole["end"], F.array_max(F.transform(inside, lambda r: r["end"]))).alias("end"), whole["kind"].alias("kind"), whole["value"].alias("value"),
        )

    each_whole, each_run = (F.flatten(F.transform(groups, lambda g: g["spans"])) for groups in (wholes, runs))
    return F.array_sort(F.concat(F.transform(each_whole, widened), F.filter(each_run, lambda r: F.size(_at(r, wholes)) == 0)))


def scan_secrets(documents: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """(doc_id, known, random): the spans found in every whole text; a null text has none.

    Spans are structs (start, order, end, kind, value) in code points, end exclusive, sorted by
    start. ``known`` has the matches of KNOWN_FORMS and is never suppressed. ``random`` has
    high-entropy parts of what known forms leave of other strings, without those that match a
    pattern of ``allowed``. Repeated rows are scanned each for itself.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.array_sort(F.concat(*(_spans(text, kind, i, *form) for i, (kind, *form) in enumerate(KNOWN_FORMS))))
    order, allowed = len(KNOWN_FORMS), ALLOWED if allowed is None else allowed
    scanned = documents.select("doc_id", text.alias("text"), known.alias("known")).withColumn("groups", _grouped(F.col("known")))
    split = scanned.select(
        "doc_id", "known", _random_spans(F.col("text"), F.col("groups"), order, allowed, RUN, ".").alias("runs"),
        _random_spans(F.col("text"), F.col("groups"), order, allowed, CANDIDATE, SIGN).alias("wholes"),
    )
    grouped = split.select("doc_id", "known", _grouped(F.col("runs")).alias("runs"), _grouped(F.col("wholes")).alias("wholes"))
    return grouped.select("doc_id", "known", _joined_spans(F.col("runs"), F.col("wholes")).alias("random"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
