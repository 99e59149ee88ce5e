"""Conform raw extracts to their declared schemas and check their rules.

Extracts arrive with whatever column order, case and types their reader
produced (CSV gives text, Parquet gives types).  ``conform`` binds columns by
lower-cased name, never by position, and casts each to its declared type.
``check_constraints`` counts rule violations of the raw values, and
``validate`` rejects a conformed extract that breaks a rule, before anything
is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlake.functions.dates import SNAPSHOT_DATE_FORMATS, parse_date_text
from ledgerlake.sources.schemas import TableSpec


class SchemaMismatch(ValueError):
    """The extract has a column its target schema does not declare."""


class LoadRejected(ValueError):
    """The extract breaks a rule of its target table; nothing was written."""

    def __init__(self, table: str, reasons: list[str]):
        self.table = table
        self.reasons = reasons
        super().__init__(f"{table}: " + "; ".join(reasons))


def _by_lower_name(df: DataFrame) -> dict[str, str]:
    return {c.lower(): c for c in df.columns}


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def conform(extract: DataFrame, spec: TableSpec, date_formats=SNAPSHOT_DATE_FORMATS) -> DataFrame:
    """Select the spec's columns by name, in order, cast to their types.

    Columns the extract lacks become typed NULLs.  A column the spec lacks
    raises :class:`SchemaMismatch`.  Date columns held as text are parsed by
    ``date_formats``; any other failed cast becomes NULL, which validation
    then reports for required columns.
    """
    present = _by_lower_name(extract)
    unknown = sorted(set(present) - set(spec.column_names))
    if unknown:
        raise SchemaMismatch(f"{spec.name}: columns not in the target schema: {', '.join(unknown)}")
    cols = []
    for name, dtype in spec.columns:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
            continue
        src = _ref(present[name])
        if name in spec.date_text:
            cols.append(parse_date_text(src, date_formats).alias(name))
        elif isinstance(dtype, StringType):
            cols.append(src.cast(dtype).alias(name))
        else:
            cols.append(src.try_cast(dtype).alias(name))
    return extract.select(*cols)


def _rule_counts(df: DataFrame, rules: list[tuple[str, str, Column]]) -> list[tuple[str, str, int]]:
    """Evaluate all ``(rule, column, violation predicate)`` in one aggregate pass."""
    if not rules:
        return []
    row = df.agg(*[F.count_if(pred).alias(f"_{i}") for i, (_, _, pred) in enumerate(rules)]).first()
    return [(rule, col, int(row[f"_{i}"])) for i, (rule, col, _) in enumerate(rules)]


def _raw_rules(raw: DataFrame, spec: TableSpec, date_formats) -> list[tuple[str, str, Column]]:
    present = _by_lower_name(raw)
    rules = []
    for c in spec.required:
        if c in present:
            rules.append(("not_null", c, _ref(present[c]).isNull()))
        else:
            rules.append(("not_null", c, F.lit(True)))
    for c, limit in spec.max_lengths.items():
        if c in present:
            rules.append(("max_length", c, F.char_length(_ref(present[c]).cast("string")) > limit))
    for c in spec.date_text:
        if c in present:
            v = _ref(present[c])
            rules.append(("bad_date", c, v.isNotNull() & parse_date_text(v, date_formats).isNull()))
    return rules


def _duplicate_key_rows(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows of ``df`` whose key occurs on more than one row, as one count."""
    groups = df.groupBy(*key).count().where(F.col("count") > 1)
    return groups.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"))


def check_constraints(raw: DataFrame, spec: TableSpec, date_formats=SNAPSHOT_DATE_FORMATS) -> list[tuple[str, str, int]]:
    """``(rule, column_name, violations)`` of a raw extract, before any cleaning.

    One aggregate pass counts NULLs in required columns, overlong text and
    unparsable dates; one more aggregate counts rows whose key repeats.  Key
    columns held as date text are compared as parsed dates, so the same day
    written in two formats is the same key.
    """
    out = [r for r in _rule_counts(raw, _raw_rules(raw, spec, date_formats)) if r[2] > 0]
    if spec.key:
        present = _by_lower_name(raw)
        if all(k in present for k in spec.key):
            keyed = raw.select(
                *[
                    (parse_date_text(_ref(present[k]), date_formats) if k in spec.date_text else _ref(present[k])).alias(k)
                    for k in spec.key
                ]
            )
            # An unreadable date is a violation of its own and says nothing about the key.
            readable = keyed.dropna(subset=[k for k in spec.key if k in spec.date_text]) if spec.date_text else keyed
            n = int(_duplicate_key_rows(readable, spec.key).first()["n"])
            if n:
                out.append(("duplicate_key", ",".join(spec.key), n))
    return out


def validate(conformed: DataFrame, spec: TableSpec, raw: DataFrame | None = None, date_formats=SNAPSHOT_DATE_FORMATS):
    """Raise :class:`LoadRejected` when a conformed extract breaks a rule.

    Rules: a NULL in a required column, text longer than its limit (in
    characters), a date text that parses in no format (needs ``raw``), and
    two distinct rows sharing the key.
    """
    rules = [("not_null", c, F.col(c).isNull()) for c in spec.required]
    rules += [
        ("max_length", c, F.char_length(F.col(c)) > n) for c, n in spec.max_lengths.items() if c in spec.column_names
    ]
    reasons = [f"{rule} violated by {n} rows in {col}" for rule, col, n in _rule_counts(conformed, rules) if n]
    if raw is not None and spec.date_text:
        present = _by_lower_name(raw)
        date_rules = [
            ("bad_date", c, _ref(present[c]).isNotNull() & parse_date_text(_ref(present[c]), date_formats).isNull())
            for c in spec.date_text
            if c in present
        ]
        reasons += [f"{rule} in {n} rows of {col}" for rule, col, n in _rule_counts(raw, date_rules) if n]
    if spec.key:
        n = int(_duplicate_key_rows(conformed.distinct(), spec.key).first()["n"])
        if n:
            reasons.append(f"duplicate_key: {n} distinct rows share a key ({','.join(spec.key)})")
    if reasons:
        raise LoadRejected(spec.name, reasons)
