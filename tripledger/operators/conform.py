"""Map archive CSV headers to trips columns and conform decoded rows.

Two rule sets exist. The bulk loader renames legacy headers by exact,
case-sensitive match. The incremental loader matches loosely: first exact
matches ignoring case, then, target by target, the first unclaimed header
that contains a candidate. Both are computed per archive with higher-order
array functions on the header array, so the mapping stays a JVM expression
over one small row per archive.

Rows are then conformed by picking, for each trips column, the cell at the
position its header holds. The per-archive positions are joined to the rows
on ``path``; the join side has one row per archive, so it is broadcast after
a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions import normalise_rider_type, parse_decimal_number, parse_trip_timestamp
from tripledger.schema import (
    ARCHIVE_COLUMNS,
    COORDINATE_COLUMNS,
    FUZZY_HEADER_CANDIDATES,
    LEGACY_HEADER_MAP,
)

BULK = "bulk"
INCREMENTAL = "incremental"


def _exact_targets(header: Column) -> Column:
    """Target of each header under the bulk rules (NULL means dropped)."""
    legacy = F.create_map(*[F.lit(x) for k, v in LEGACY_HEADER_MAP.items() for x in (k, v)])
    own = F.array(*[F.lit(c) for c in ARCHIVE_COLUMNS])
    return F.transform(
        header,
        lambda h: F.coalesce(
            F.try_element_at(legacy, h),
            F.when(F.array_contains(own, h), h),
        ),
    )


def _fuzzy_claims(header: Column) -> Column:
    """Header position claimed by each loose-matching target (-1 for none).

    Phase 1: each target claims the first header equal to one of its
    candidates, ignoring case. Phase 2: in target order, a target without a
    claim takes the first unclaimed header, in file order, whose lower-case
    form contains a candidate. The second phase is a fold (``aggregate``)
    over the targets with the claims array as its state.
    """
    lower = F.transform(header, lambda h: F.lower(h))
    idx = F.when(F.size(header) > 0, F.sequence(F.lit(0), F.size(header) - 1)).otherwise(
        F.array().cast("array<int>")
    )
    cands = F.array(
        *[F.struct(F.lit(a.lower()).alias("a"), F.lit(b.lower()).alias("b")) for _, (a, b) in FUZZY_HEADER_CANDIDATES]
    )

    def first_index(pred) -> Column:
        return F.coalesce(F.try_element_at(F.filter(idx, pred), F.lit(1)), F.lit(-1))

    def equals_candidate(k: int):
        return lambda i: (lower[i] == cands[k]["a"]) | (lower[i] == cands[k]["b"])

    exact = F.array(*[first_index(equals_candidate(k)) for k in range(len(FUZZY_HEADER_CANDIDATES))])

    def claim(state: Column, k: Column) -> Column:
        found = first_index(
            lambda i: ~F.array_contains(state, i)
            & (F.contains(lower[i], cands[k]["a"]) | F.contains(lower[i], cands[k]["b"]))
        )
        return F.when(state[k] >= 0, state).otherwise(
            F.transform(state, lambda v, j: F.when(j == k, found).otherwise(v))
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(len(FUZZY_HEADER_CANDIDATES) - 1)), exact, claim)


def _fuzzy_targets(header: Column, claims: Column) -> Column:
    """Target of each header under the loose rules of the incremental loader."""
    names = F.array(*[F.lit(t) for t, _ in FUZZY_HEADER_CANDIDATES])
    own = F.array(*[F.lit(c) for c in ARCHIVE_COLUMNS])
    return F.transform(
        header,
        lambda h, i: F.when(F.array_contains(claims, i), names[F.array_position(claims, i) - 1]).when(
            F.array_contains(own, h), h
        ),
    )


def header_targets(headers: DataFrame, mode: str = BULK) -> DataFrame:
    """Per readable archive: its header and the aligned array of targets."""
    readable = headers.where(F.col("error").isNull() & F.col("header").isNotNull())
    if mode == BULK:
        return readable.select("path", "header", _exact_targets(F.col("header")).alias("targets"))
    with_claims = readable.select("path", "header", _fuzzy_claims(F.col("header")).alias("claims"))
    return with_claims.select("path", "header", _fuzzy_targets(F.col("header"), F.col("claims")).alias("targets"))


def header_mapping(headers: DataFrame, mode: str = BULK) -> DataFrame:
    """One row per archive and header position: (path, position, header, target)."""
    return header_targets(headers, mode).select(
        "path", F.posexplode(F.arrays_zip("header", "targets")).alias("position", "pair")
    ).select(
        "path",
        F.col("position").cast("int").alias("position"),
        F.col("pair.header").alias("header"),
        F.col("pair.targets").alias("target"),
    )


def require_time_columns(headers: DataFrame) -> DataFrame:
    """Archives whose loosely mapped header lacks a start or an end time."""
    return missing_time_columns(header_targets(headers, INCREMENTAL))


def missing_time_columns(t: DataFrame) -> DataFrame:
    """Archives of a header-target table without a start or an end time target."""
    missing = F.filter(
        F.array(
            F.when(F.array_position("targets", "started_at") == 0, F.lit("started_at")),
            F.when(F.array_position("targets", "ended_at") == 0, F.lit("ended_at")),
        ),
        lambda x: x.isNotNull(),
    )
    return t.select("path", missing.alias("missing")).where(F.size("missing") > 0)


def header_positions(targets: DataFrame) -> DataFrame:
    """Per archive: the 1-based header position of each trips column (0 if absent).

    Computed once per archive on the small side, so the per-row work is a
    plain array lookup.
    """
    return targets.select(
        "path",
        *[F.array_position("targets", name).cast("int").alias(f"pos_{name}") for name in ARCHIVE_COLUMNS],
    )


def conform_rows(rows: DataFrame, targets: DataFrame, keep_texts: bool = False) -> DataFrame:
    """Conform decoded record rows to the 13 archive columns of trips.

    Each column takes the cell of the first header mapped to it, else NULL.
    Without a ride_id header, ride_id is 'legacy_' plus the record position;
    NULL cells of a real ride_id column stay NULL. Timestamps are parsed,
    coordinates read as numbers, every other cell kept exactly as text.
    """
    small = header_positions(targets)
    # get() is 0-based and NULL outside the array, so a missing header (0)
    # yields NULL without a branch.
    picked = rows.join(small, "path").select(
        "path",
        "row_no",
        (F.col("pos_ride_id") > 0).alias("has_ride_id"),
        *[F.get("cells", F.col(f"pos_{name}") - 1).alias(name) for name in ARCHIVE_COLUMNS],
    )
    cols = {}
    for name in ARCHIVE_COLUMNS:
        raw = F.col(name)
        if name == "ride_id":
            legacy = F.concat(F.lit("legacy_"), F.col("row_no").cast("string"))
            cols[name] = F.when(F.col("has_ride_id"), raw).otherwise(legacy)
        elif name in ("started_at", "ended_at"):
            cols[name] = parse_trip_timestamp(raw)
        elif name in COORDINATE_COLUMNS:
            cols[name] = parse_decimal_number(raw)
        else:
            cols[name] = raw
    out = [F.col("path"), F.col("row_no")] + [c.alias(n) for n, c in cols.items()]
    if keep_texts:
        out += [F.col("started_at").alias("started_text"), F.col("ended_at").alias("ended_text")]
    return picked.select(*out)


def has_both_times(df: DataFrame) -> DataFrame:
    return df.where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())


def with_period_from_start(df: DataFrame) -> DataFrame:
    """Year and month of each row's own wall-clock start time."""
    return df.withColumn("year", F.year("started_at")).withColumn("month", F.month("started_at"))


def normalise_rider_column(df: DataFrame) -> DataFrame:
    return df.withColumn("member_casual", normalise_rider_type("member_casual"))


def quarantine_reason() -> Column:
    s, e = F.col("started_at").isNull(), F.col("ended_at").isNull()
    return F.when(s & e, F.lit("both")).when(s, F.lit("started_at")).when(e, F.lit("ended_at"))
