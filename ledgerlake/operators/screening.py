"""Screening of source rows: reasons to quarantine them, readings far off their neighbours, mistyped codes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def strip_white_space(text: Column) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def quarantine_reasons(observations: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a row breaks, or NULL for a clean row.

    Rules, in order: a NULL area code, a NULL date, a code with leading or trailing
    white space, a negative cumulative total (cases, deaths or tests), a negative
    reproduction rate.
    """
    code = F.col("iso_code")
    negative_total = (F.col("total_cases") < 0) | (F.col("total_deaths") < 0) | (F.col("total_tests") < 0)
    reason = (
        F.when(code.isNull(), F.lit("null_iso_code"))
        .when(F.col("date").isNull(), F.lit("null_date"))
        .when(code != strip_white_space(code), F.lit("untrimmed_code"))
        .when(F.coalesce(negative_total, F.lit(False)), F.lit("negative_total"))
        .when(F.coalesce(F.col("reproduction_rate") < 0, F.lit(False)), F.lit("negative_rate"))
    )
    return observations.select("*", reason.alias("reason"))


def implausible_readings(latest: DataFrame, columns: Sequence[str], reach: int = 7, tolerance: float = 5.0) -> DataFrame:
    """Readings further from the median around them than ``tolerance`` times the median distance from it.

    ``latest`` has one report per area and day. Each column is judged for itself over its values that
    are not NULL: a reading, and up to ``reach`` before and after it, as many on either side. No
    bounds are needed, and steady growth never stands out, however fast it is.
    """
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("reported")) for c in columns))).alias("value")
    readings = latest.select("iso_code", "date", values).select("iso_code", "date", "value.*").where("reported IS NOT NULL")
    by_day = Window.partitionBy("iso_code", "column_name").orderBy("date")
    steps = range(1, reach + 1)
    around = readings.select("*", *(f("reported", n).over(by_day).alias(f"{side}_{n}") for side, f in (("before", F.lag), ("after", F.lead)) for n in steps))
    line = [*(f"before_{n}" for n in reversed(steps)), "reported", *(f"after_{n}" for n in steps)]
    # Where no value falls, a reading is the median around it and never stands out.
    falls = reduce(Column.__or__, (F.coalesce(F.col(b) < F.col(a), F.lit(False)) for a, b in zip(line, line[1:])), F.lit(False))
    pairs = (F.when(F.col(f"before_{n}").isNotNull() & F.col(f"after_{n}").isNotNull(), F.array(f"before_{n}", f"after_{n}")) for n in steps)
    near = F.concat(F.array("reported"), F.flatten(F.array_compact(F.array(*pairs))))

    def median(values: Column) -> Column:
        return F.array_sort(values)[F.floor(F.size(values) / 2).cast("int")]

    def judged(near: Column) -> Column:
        return F.transform(F.array(median(near)), lambda m: F.struct(m.alias("expected"), median(F.transform(near, lambda x: F.abs(x - m))).alias("spread")))

    # Judged inside an array, so that each median is computed once a row and not once a value.
    found = around.where(falls).select("iso_code", "date", "column_name", "reported", near.alias("near")).select(
        "iso_code", "date", "column_name", "reported", F.inline(judged(F.col("near")))
    )
    return found.where(F.abs(F.col("reported") - F.col("expected")) > tolerance * F.col("spread"))


# Stands for a replaced character; names that hold it themselves only meet more often.
_ANY = "\0"


def _edited(text: Column, first: Column, instead: str = "") -> Column:
    """All texts with one character of ``text``, from the place ``first`` on, removed or put ``instead``."""
    places = F.when(F.length(text) >= first, F.sequence(first, F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.lit(instead), F.substring(text, i + 1, F.length(text))))


def _piece_keys(name: Column, mine: int) -> Column:
    """Hashes under which long names meet: two edits leave one of three pieces of the left name whole, moved by two places at most."""
    length = F.length(name)
    of_left = [length] if mine == 0 else [length + n for n in range(-2, 3)]
    moves = F.array(*map(F.lit, [0] if mine == 0 else range(-2, 3)))

    def hashes(whole: Column, piece: int) -> Column:
        start, end = (F.floor(whole * n / 3).cast("int") for n in (piece, piece + 1))
        return F.transform(moves, lambda move: F.xxhash64(F.substring(name, start + 1 + move, end - start), whole, F.lit(piece)))

    return F.array_distinct(F.concat(*(hashes(whole, piece) for whole in of_left for piece in range(3))))


def _edit_keys(name: Column, removed: Column, replaced: Column, mine: int) -> Column:
    """Hashes under which a short name meets all short names at most two edits away.

    ``removed`` and ``replaced`` are its texts with one edited character. Names meet if they are equal
    after as many characters are replaced in both and some removed from either, two edits in all.
    Each hash tells these numbers, so names further apart do not meet. ``mine`` is 0 for the left
    names and 1 for the right ones.
    """

    def hashes(texts: Column, replacements: int, own: int, other: int) -> Column:
        kind = (replacements, *((own, other) if mine == 0 else (other, own)))
        return F.transform(texts, lambda x: F.xxhash64(x, *map(F.lit, kind)))

    # The second of two equal edits stands behind the first one.
    keys = [hashes(F.array(name), 0, 0, n) for n in range(3)] + [hashes(removed, 0, 1, n) for n in range(2)] + [hashes(replaced, 1, 0, n) for n in range(2)]
    keys += [
        F.flatten(F.transform(removed, lambda x, i: hashes(_edited(x, i + 1), 0, 2, 0))),
        F.flatten(F.transform(removed, lambda x: hashes(_edited(x, F.lit(1), _ANY), 1, 1, 0))),
        F.flatten(F.transform(replaced, lambda x, i: hashes(_edited(x, i + 2, _ANY), 2, 0, 0))),
    ]
    return F.array_distinct(F.concat(*keys))


def similar_names(left: DataFrame, right: DataFrame, short: int = 16) -> DataFrame:
    """(left_name, right_name, distance) of all names (column ``name``) at most two edits apart.

    An edit inserts, deletes or replaces a character. Names meet in a join by hashes, and only names
    that meet are compared. The hashes are those of all edited texts, whose number grows with the
    square of a name's length; names of more than ``short`` characters meet by pieces instead.
    """
    # A name is small but has hundreds of hashes, so names are dealt to all tasks whatever their size.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keyed(names: DataFrame, alias: str, mine: int) -> DataFrame:
        name, length, none = F.col("name"), F.length("name"), F.array().cast("array<bigint>")
        once = names.repartition(tasks, "name").distinct().select("name", _edited(name, F.lit(1)).alias("removed"), _edited(name, F.lit(1), _ANY).alias("replaced"))
        # Names near the limit have both kinds of hashes, so they meet shorter and longer ones.
        by_edits = F.when(length <= short + 2, _edit_keys(name, F.col("removed"), F.col("replaced"), mine)).otherwise(none)
        by_pieces = F.when(length > short, _piece_keys(name, mine)).otherwise(none)
        return once.select(name.alias(alias), F.explode(F.concat(by_edits, by_pieces)).alias("key"))

    # Merging keeps the hashes out of the driver, which would have to hold them for a broadcast.
    met = keyed(left, "left_name", 0).hint("merge").join(keyed(right, "right_name", 1), "key").select("left_name", "right_name").distinct()
    return met.withColumn("distance", F.levenshtein("left_name", "right_name", 2)).where("distance >= 0")


def code_suggestions(named: DataFrame, observed: DataFrame, allowed: DataFrame) -> DataFrame:
    """Listed codes that an unlisted one may stand for: (unlisted_code, listed_code, name_distance).

    ``named`` has (iso_code, location) rows of any source. A pair counts if two of its names, without
    case and surrounding white space, are at most two edits apart; the smallest distance is given.
    """
    listed = allowed.where("iso_code IS NOT NULL").select("iso_code").distinct()
    unlisted = observed.where("iso_code IS NOT NULL").select("iso_code").distinct().join(listed, "iso_code", "left_anti")
    names = named.select("iso_code", F.lower(strip_white_space(F.col("location"))).alias("name")).where("name != ''").distinct()
    ours, theirs = names.join(unlisted, "iso_code", "left_semi"), names.join(listed, "iso_code", "left_semi")
    pairs = similar_names(ours.select("name"), theirs.select("name"))
    found = pairs.join(ours.select(F.col("iso_code").alias("unlisted_code"), F.col("name").alias("left_name")), "left_name").join(
        theirs.select(F.col("iso_code").alias("listed_code"), F.col("name").alias("right_name")), "right_name"
    )
    return found.groupBy("unlisted_code", "listed_code").agg(F.min("distance").alias("name_distance"))
