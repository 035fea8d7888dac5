"""Row rules of the trip contract: reject and warning flags, the clean/quarantine split and counts.

``evaluate_trips`` is the single place where every raw row gets its flags. Everything else
(Silver, quarantine, rule counts, scorecards) is a projection or aggregation of its result, so a
job that needs several of them can persist it once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerwatch.functions.columns import (
    any_nonfinite,
    is_nonfinite,
    ntz,
    whole_seconds_between,
)
from peerwatch.presets import (
    DEFAULT_PERIOD,
    DEFAULT_RECORD_PREFIX,
    MONEY_COLUMNS,
    RAW_COLUMNS,
    REJECT_RULES,
    REQUIRED_COLUMNS,
    WARNING_RULES,
    Period,
)



def _pickup() -> Column:
    return F.col("tpep_pickup_datetime")


def _dropoff() -> Column:
    return F.col("tpep_dropoff_datetime")

LABELS = ["borough", "zone", "service_zone"]


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def row_fingerprint(cols: list[str] = RAW_COLUMNS) -> Column:
    """64-bit hash of a row; equal rows (NULL = NULL, NaN = NaN, 0.0 = -0.0) hash alike."""
    return F.xxhash64(*[F.col(c) for c in cols])


def duplicate_candidates(numbered: DataFrame, cols: list[str] = RAW_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose row hash is unique (never copies) and those sharing a hash.

    Only the hash travels in the counting shuffle, with map-side partial counts, so a group of
    copies holding a large share of all rows costs no more than any other key.
    """
    hashed = numbered.withColumn("_row_hash", row_fingerprint(cols))
    shared = hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_row_hash")
    unique_rows = hashed.join(shared, "_row_hash", "left_anti")
    candidates = hashed.join(shared, "_row_hash", "left_semi")
    return unique_rows, candidates


def exact_copy_groups(candidates: DataFrame, cols: list[str] = RAW_COLUMNS) -> DataFrame:
    """Exact groups among rows that share a hash, keyed by a struct of all columns.

    Grouping and joining on the struct compare fields null-safely, with NaN equal to NaN and 0.0
    equal to -0.0, like the grouping of the individual columns.
    """
    keyed = candidates.withColumn("_row_key", F.struct(*cols))
    return keyed.groupBy("_row_hash", "_row_key").agg(
        F.min("source_row_number").alias("_first_row"),
        F.count(F.lit(1)).alias("_copies"),
        F.collect_list("source_row_number").alias("_numbers"),
    )


def copy_keys(cols: list[str] = RAW_COLUMNS) -> dict[str, Column]:
    """Two 64-bit hashes of a row with different seeds, each over its values and a bit for every NULL.

    Rows are taken as equal if both agree; among 10^12 different rows, the chance that any two do so is about 10^-14.
    """
    nulls = reduce(lambda a, b: a + b, [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(cols)])
    return {f"_key_{seed}": F.xxhash64(F.lit(seed), nulls, *cols) for seed in (1, 2)}


def copied_rows(numbered: DataFrame, earlier: DataFrame | None = None, cols: list[str] = RAW_COLUMNS) -> DataFrame:
    """The keys that several rows share, with the lowest row number of each, or 0 if the key is among those of ``earlier`` rows.

    Only keys and numbers are shuffled, after partial counts, so copies of one row that make up a large share of the table cost no more.
    """
    keys = copy_keys(cols)
    counted = numbered.select("source_row_number", *[k.alias(n) for n, k in keys.items()]).groupBy(*keys)
    found = counted.agg(F.min("source_row_number").alias("_first_row"), F.count(F.lit(1)).alias("_copies"))
    if earlier is None:
        return found.where("_copies > 1").drop("_copies")
    seen = earlier.select(*keys).distinct().withColumn("_seen", F.lit(True))
    first = F.when(F.col("_seen"), F.lit(0)).otherwise(F.col("_first_row")).cast("long")
    return found.join(seen, list(keys), "left").where("_copies > 1 or _seen").select(*keys, first.alias("_first_row"))


def flag_exact_duplicates(numbered: DataFrame, copied: DataFrame | None = None, cols: list[str] = RAW_COLUMNS) -> DataFrame:
    """Add ``exact_duplicate``: a row with a lower number is equal to this one on every column.

    ``copied`` is the table that ``copied_rows`` gives. Few rows have copies, so once it is written, Spark sees that it is small
    and sends it to the rows instead of shuffling them.
    """
    keys = copy_keys(cols)
    later = F.coalesce(F.col("source_row_number") > F.col("_first_row"), F.lit(False))
    firsts = copied_rows(numbered, cols=cols) if copied is None else copied
    return numbered.withColumns(keys).join(firsts, list(keys), "left").withColumn("exact_duplicate", later).drop("_first_row", *keys)


def zone_labels(zones: DataFrame, side: str) -> DataFrame:
    """Lookup columns renamed for one side of the trip ('pickup' or 'dropoff')."""
    return zones.select(
        F.col("LocationID").alias(f"_{side}_location"),
        F.col("Borough").alias(f"{side}_borough"),
        F.col("Zone").alias(f"{side}_zone"),
        F.col("service_zone").alias(f"{side}_service_zone"),
    )


def with_zone_labels(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left-join pickup and drop-off labels; unmatched rows keep NULL labels.

    The lookup is a small dimension, so Spark broadcasts it from its file size.
    """
    pu, do = zone_labels(zones, "pickup"), zone_labels(zones, "dropoff")
    joined = trips.join(pu, trips["PULocationID"].cast("long") == pu["_pickup_location"], "left")
    joined = joined.join(do, joined["DOLocationID"].cast("long") == do["_dropoff_location"], "left")
    return joined


def reject_rule_columns(period: Period) -> dict[str, Column]:
    """The nine reject rules as non-NULL booleans, in code order."""
    start, end = ntz(period.start_text), ntz(period.end_text)
    dist = F.col("trip_distance")
    pax = F.col("passenger_count")
    return {
        "required_field_missing": _any([F.col(c).isNull() for c in REQUIRED_COLUMNS]),
        "pickup_outside_month": F.coalesce((_pickup() < start) | (_pickup() >= end), F.lit(False)),
        "dropoff_before_pickup": F.coalesce(_dropoff() < _pickup(), F.lit(False)),
        "unknown_pickup_zone": F.col("PULocationID").isNotNull() & F.col("_pickup_location").isNull(),
        "unknown_dropoff_zone": F.col("DOLocationID").isNotNull() & F.col("_dropoff_location").isNull(),
        "invalid_trip_distance": F.coalesce((dist < 0) | is_nonfinite(dist), F.lit(False)),
        "invalid_passenger_count": F.coalesce(~pax.between(0, 9), F.lit(False)),
        "nonfinite_monetary_value": any_nonfinite(MONEY_COLUMNS),
        "exact_duplicate": F.col("exact_duplicate"),
    }


def warning_rule_columns() -> dict[str, Column]:
    """The seven warning rules; the four value rules stay NULL when their value is NULL."""
    dist = F.col("trip_distance")
    return {
        "passenger_count_missing": F.col("passenger_count").isNull(),
        "zero_duration": F.coalesce(_dropoff() == _pickup(), F.lit(False)),
        "duration_over_24h": F.coalesce(_dropoff() - _pickup() > F.expr("INTERVAL '24' HOUR"), F.lit(False)),
        "zero_trip_distance": dist == 0,
        "trip_distance_over_200": dist > 200,
        "negative_fare_amount": F.col("fare_amount") < 0,
        "negative_total_amount": F.col("total_amount") < 0,
    }


def joined_codes(flags: dict[str, Column] | list[str]) -> Column:
    """Codes of the true flags joined with '|', in the given order; '' when none is true."""
    names = list(flags)
    return F.concat_ws("|", *[F.when(F.col(n), F.lit(n)) for n in names])


def evaluate_trips(
    numbered: DataFrame,
    zones: DataFrame,
    period: Period = DEFAULT_PERIOD,
    record_prefix: str = DEFAULT_RECORD_PREFIX,
    copied: DataFrame | None = None,
) -> DataFrame:
    """Every raw row with ids, derived fields, zone labels, all 16 rule flags and joined codes."""
    return evaluate_flagged(flag_exact_duplicates(numbered, copied), zones, period, record_prefix)


def evaluate_flagged(
    numbered_flagged: DataFrame,
    zones: DataFrame,
    period: Period = DEFAULT_PERIOD,
    record_prefix: str = DEFAULT_RECORD_PREFIX,
) -> DataFrame:
    """``evaluate_trips`` for rows whose ``exact_duplicate`` flag is already known (e.g. from a stream's state)."""
    flagged = with_zone_labels(numbered_flagged, zones)
    rejects = reject_rule_columns(period)
    warnings = warning_rule_columns()
    evaluated = flagged.select(
        F.concat(F.lit(record_prefix), F.format_string("%07d", F.col("source_row_number"))).alias("record_id"),
        "source_row_number",
        *RAW_COLUMNS,
        F.to_date(_pickup()).alias("pickup_date"),
        whole_seconds_between(_pickup(), _dropoff()).alias("trip_duration_seconds"),
        F.col("passenger_count").isNotNull().alias("passenger_count_known"),
        *[f"pickup_{x}" for x in LABELS],
        *[f"dropoff_{x}" for x in LABELS],
        *[expr.alias(name) for name, expr in rejects.items()],
        *[expr.alias(name) for name, expr in warnings.items()],
    )
    return evaluated.withColumns(
        {
            "should_quarantine": _any([F.col(n) for n in REJECT_RULES]),
            "quarantine_reasons": joined_codes(REJECT_RULES),
            "quality_warning_codes": joined_codes(WARNING_RULES),
        }
    )


SILVER_COLUMNS = (
    ["record_id", "source_row_number", *RAW_COLUMNS]
    + ["pickup_date", "trip_duration_seconds", "passenger_count_known"]
    + [f"pickup_{x}" for x in LABELS]
    + [f"dropoff_{x}" for x in LABELS]
    + ["quality_warning_codes"]
)
QUARANTINE_COLUMNS = SILVER_COLUMNS + REJECT_RULES + ["quarantine_reasons"]


def silver_rows(evaluated: DataFrame) -> DataFrame:
    """Accepted rows: no reject rule fired. Values are kept as received."""
    return evaluated.where(~F.col("should_quarantine")).select(*SILVER_COLUMNS)


def quarantine_rows(evaluated: DataFrame) -> DataFrame:
    """Rejected rows with raw values, the nine flags and the joined reasons."""
    return evaluated.where(F.col("should_quarantine")).select(*QUARANTINE_COLUMNS)


def reject_flags(evaluated: DataFrame) -> DataFrame:
    return evaluated.select("source_row_number", *REJECT_RULES, "should_quarantine", "quarantine_reasons")


def warning_flags(evaluated: DataFrame) -> DataFrame:
    return evaluated.select("source_row_number", *WARNING_RULES, "quality_warning_codes")


def rule_counts(evaluated: DataFrame) -> DataFrame:
    """Rows per rule over all input in one aggregation, unpivoted to one row per rule."""
    rules = REJECT_RULES + WARNING_RULES
    counts = evaluated.agg(*[F.count_if(F.col(r)).alias(r) for r in rules])
    stacked = counts.unpivot([], rules, "rule", "rows")
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r), F.lit(i + 1))])
    return stacked.select(
        "rule",
        F.when(order[F.col("rule")] <= len(REJECT_RULES), "reject").otherwise("warning").alias("severity"),
        order[F.col("rule")].cast("int").alias("position"),
        F.col("rows").cast("long").alias("rows"),
    )


def written_rule_counts(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """``rule_counts`` of the rows that were written to Silver and quarantine, without judging them again.

    Every row that a reject rule caught is in quarantine, with its flags; both tables name the warnings of a row.
    """
    accepted = silver.select("quality_warning_codes", *[F.lit(False).alias(r) for r in REJECT_RULES])
    judged = accepted.unionByName(quarantine.select("quality_warning_codes", *REJECT_RULES))
    codes = F.concat(F.lit("|"), "quality_warning_codes", F.lit("|"))
    return rule_counts(judged.select(*REJECT_RULES, *[codes.contains(f"|{r}|").alias(r) for r in WARNING_RULES]))


def null_profile(raw: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """NULL count and rate per column, one aggregation over the table."""
    agg = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.unpivot(["_rows"], columns, "column_name", "null_count")
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i + 1))])
    return stacked.select(
        order[F.col("column_name")].cast("int").alias("position"),
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        F.try_divide(F.col("null_count").cast("double"), F.col("_rows")).alias("null_rate"),
    )


def source_profile(raw: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One-row profile: size, time ranges and rows inside, before and after the period."""
    start, end = ntz(period.start_text), ntz(period.end_text)
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(_pickup()).alias("min_pickup"),
        F.max(_pickup()).alias("max_pickup"),
        F.min(_dropoff()).alias("min_dropoff"),
        F.max(_dropoff()).alias("max_dropoff"),
        F.count_if((_pickup() >= start) & (_pickup() < end)).alias("rows_in_period"),
        F.count_if(_pickup() < start).alias("rows_before_period"),
        F.count_if(_pickup() >= end).alias("rows_after_period"),
        F.count_if(_pickup().isNull()).alias("rows_without_pickup"),
    )


def zone_key_coverage(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone-id column: non-NULL rows, rows matching the lookup, coverage and unmatched ids.

    Rows are first reduced to (id, rows) with partial aggregation, so the lookup join runs on
    distinct ids only.
    """
    keys = zones.select(F.col("LocationID").alias("_known"))
    parts = []
    for column in ["PULocationID", "DOLocationID"]:
        per_id = raw.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_id")).agg(
            F.count(F.lit(1)).alias("_rows")
        )
        tagged = per_id.join(keys, per_id["_id"].cast("long") == keys["_known"], "left")
        parts.append(
            tagged.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("non_null_rows"),
                F.coalesce(F.sum(F.when(F.col("_known").isNotNull(), F.col("_rows"))), F.lit(0))
                .cast("long")
                .alias("matched_rows"),
                F.sort_array(F.collect_list(F.when(F.col("_known").isNull(), F.col("_id")))).alias("unmatched_ids"),
            ).select(
                F.lit(column).alias("key_column"),
                "non_null_rows",
                "matched_rows",
                F.try_divide(F.col("matched_rows").cast("double"), F.col("non_null_rows")).alias("coverage"),
                F.size("unmatched_ids").cast("long").alias("unmatched_id_count"),
                F.col("unmatched_ids").cast("array<int>").alias("unmatched_ids"),
            )
        )
    return parts[0].unionByName(parts[1])


def exact_duplicate_groups(numbered: DataFrame, cols: list[str] = RAW_COLUMNS) -> DataFrame:
    """Groups of two or more exact copies: first row number, size and the later row numbers."""
    _, candidates = duplicate_candidates(numbered, cols)
    groups = exact_copy_groups(candidates, cols)
    return groups.where("_copies > 1").select(
        F.col("_first_row").alias("first_row_number"),
        F.col("_copies").alias("copies"),
        F.array_sort(F.filter("_numbers", lambda n: n != F.col("_first_row"))).alias("later_row_numbers"),
    )


def vendor_daily_quality(evaluated: DataFrame) -> DataFrame:
    """Rows received, rejected and warned per vendor and pickup date; NULLs form their own groups."""
    return evaluated.groupBy("VendorID", "pickup_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("should_quarantine").alias("quarantined_rows"),
        F.count_if(F.col("quality_warning_codes") != "").alias("warned_rows"),
    ).withColumn("quarantine_rate", F.col("quarantined_rows") / F.col("raw_rows"))


def zone_quality_hotspots(evaluated: DataFrame) -> DataFrame:
    """Rejection rate and most frequent reject rule per raw pickup zone id (unknown and NULL included)."""
    per_zone = evaluated.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("should_quarantine").alias("quarantined_rows"),
        *[F.count_if(F.col(r)).alias(r) for r in REJECT_RULES],
    )
    # Pick the rule with the largest count; ties go to the earlier rule.
    ranked = F.array(*[F.struct(F.col(r).alias("n"), F.lit(-i).alias("order"), F.lit(r).alias("rule")) for i, r in enumerate(REJECT_RULES)])
    best = F.array_max(ranked)
    return per_zone.select(
        "PULocationID",
        "raw_rows",
        "quarantined_rows",
        (F.col("quarantined_rows") / F.col("raw_rows")).alias("quarantine_rate"),
        F.when(best["n"] > 0, best["rule"]).alias("top_reason"),
    )


def quality_report(evaluated: DataFrame, lookup_check: DataFrame, raw_column_count: int, schema_differences: int) -> DataFrame:
    """Check rows (family, check_name, value) of one preparation run, from a single pass over the rows."""
    from peerwatch.presets import RULE_FAMILIES

    rules = REJECT_RULES + WARNING_RULES
    measures = {
        "input_rows": F.count(F.lit(1)),
        "silver_rows": F.count_if(~F.col("should_quarantine")),
        "quarantine_rows": F.count_if(F.col("should_quarantine")),
        **{r: F.count_if(F.col(r)) for r in rules},
        **{f"null_{c}": F.count_if(F.col(c).isNull()) for c in RAW_COLUMNS},
    }
    families = {
        "input_rows": "conservation",
        "silver_rows": "conservation",
        "quarantine_rows": "conservation",
        **RULE_FAMILIES,
        **{f"null_{c}": "nulls" for c in RAW_COLUMNS},
    }
    one_pass = evaluated.agg(*[m.cast("long").alias(k) for k, m in measures.items()])
    rows = one_pass.unpivot([], list(measures), "check_name", "value")
    lookup = lookup_check.select(
        F.col("row_count").alias("lookup_rows"),
        F.col("unique_location_ids").alias("lookup_distinct_ids"),
        F.col("incomplete_rows").alias("lookup_incomplete_rows"),
    ).unpivot([], ["lookup_rows", "lookup_distinct_ids", "lookup_incomplete_rows"], "check_name", "value")
    schema = lookup_check.select(
        F.lit(raw_column_count).cast("long").alias("raw_column_count"),
        F.lit(schema_differences).cast("long").alias("schema_differences"),
    ).unpivot([], ["raw_column_count", "schema_differences"], "check_name", "value")
    family = F.create_map(*[x for k, v in families.items() for x in (F.lit(k), F.lit(v))])
    counted = rows.select(family[F.col("check_name")].alias("family"), "check_name", F.col("value").cast("long"))
    return counted.unionByName(lookup.select(F.lit("lookup").alias("family"), "check_name", F.col("value").cast("long"))).unionByName(
        schema.select(F.lit("schema").alias("family"), "check_name", F.col("value").cast("long"))
    )
