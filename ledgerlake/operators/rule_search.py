"""Finding the rules that tables keep today, to be written to a rule file.

Text and date columns can be keys, numeric columns are measures. Keys are searched for level by
level: sets that contain a key are left out, and so are sets whose columns have too few distinct
values to tell all rows apart, or just the rows in which one of the columns is NULL.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.quality import ForeignKey, Range, TableRules, surplus_rows


def _columns(table: DataFrame, *kinds: type) -> list[str]:
    return [f.name for f in table.schema.fields if isinstance(f.dataType, kinds)]


def _distinct_values(table: DataFrame, columns: list[str]) -> dict[str, int]:
    """The number of distinct values of each column, NULL being one."""
    return dict(zip(columns, table.agg(*(F.count_distinct(F.struct(c)).alias(str(i)) for i, c in enumerate(columns))).first()))


def minimal_keys(table: DataFrame, columns: list[str], rows: int, nulls: Mapping[str, int]) -> list[tuple[str, ...]]:
    """The smallest sets of ``columns`` whose values no two rows share, NULL being equal to NULL.

    ``nulls`` has the number of NULLs of each column. A key tells any part of the rows apart, also those
    in which one column is NULL. Sets with too few values for that are left out; all others are counted.
    """
    if not columns:
        return []
    distinct = _distinct_values(table, sorted(columns))
    keys = [(c,) for c in distinct if distinct[c] == rows]
    others = [c for c in distinct if distinct[c] < rows]
    parts = [(rows, distinct)]
    if len(others) > 1:
        parts += [(nulls[c], _distinct_values(table.where(F.col(c).isNull()), others)) for c in others if nulls[c] > 1]
    for size in range(2, len(others) + 1):
        sets = [
            s for s in combinations(others, size)
            if not any(set(k) <= set(s) for k in keys) and all(math.prod(values[c] for c in s) >= n for n, values in parts)
        ]
        keys += [s for s in sets if not surplus_rows(table, s).first()["surplus"]]
    return keys


def kept_rules(table: DataFrame) -> TableRules:
    """Columns without NULLs, minimal keys, and the range of every numeric column; nothing for an empty table."""
    numbers = _columns(table, T.NumericType)
    bounds = [f(F.col(c).cast("double")).alias(f"{name}_{c}") for c in numbers for name, f in (("min", F.min), ("max", F.max))]
    found = table.agg(F.count(F.lit(1)).alias("rows"), *(F.count(c).alias(f"known_{c}") for c in table.columns), *bounds).first()
    if not found["rows"]:
        return TableRules()
    nulls = {c: found["rows"] - found[f"known_{c}"] for c in table.columns}
    keys = minimal_keys(table, _columns(table, T.StringType, T.DateType), found["rows"], nulls)
    ranges = tuple(Range(c, found[f"min_{c}"], found[f"max_{c}"]) for c in numbers if found[f"known_{c}"])
    return TableRules(tuple(c for c in table.columns if found[f"known_{c}"] == found["rows"]), tuple(keys), ranges=ranges)


def kept_references(child: DataFrame, parent: DataFrame, parent_name: str, parent_keys: list[str]) -> tuple[ForeignKey, ...]:
    """Text columns of ``child`` whose values, NULL included, all occur in a text column of ``parent`` that is a key."""
    found = []
    for column in _columns(child, T.StringType):
        values = child.select(column).distinct()
        found += [ForeignKey(column, parent_name, key) for key in parent_keys if values.subtract(parent.select(key)).isEmpty()]
    return tuple(found)


def propose_rules(tables: Mapping[str, DataFrame], references: Mapping[str, str]) -> dict[str, TableRules]:
    """The rules that each table keeps; ``references`` names the table that a table's columns may refer to."""
    rules = {name: kept_rules(table) for name, table in tables.items()}
    for child, parent in references.items():
        if rules[child].not_null or rules[child].unique or rules[child].ranges:
            texts = _columns(tables[parent], T.StringType)
            keys = [k[0] for k in rules[parent].unique if len(k) == 1 and k[0] in texts]
            rules[child].foreign_keys = kept_references(tables[child], tables[parent], parent, keys)
    return rules
