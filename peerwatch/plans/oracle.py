"""DuckDB SQL that states independently what some queries return, used by the test suite.

Each file in ``sql/`` is named after the query it checks and reads the tables as views named like
the tables (``trip_records``, ``taxi_zones``, ...); raw rows are numbered in scan order. The row rules are tested on hand-made rows instead. What is
computed from judged rows is stated over a view ``evaluated`` of them. Files that start with a comma or read ``evaluated`` or ``silver`` continue
``OVER_EVALUATED_ROWS``. ``_dense_alerts_template.sql`` is the dense alert rule set, filled in with a profile's thresholds.
"""

from __future__ import annotations

from pathlib import Path

from peerwatch.presets import DEFAULT_PERIOD, DENSE_DEFAULT, SPARSE_DEFAULT, DenseProfile, Period, SparseProfile

SQL_DIR = Path(__file__).with_name("sql")

OVER_EVALUATED_ROWS = """
WITH numbered AS (
  SELECT row_number() OVER () AS source_row_number, * FROM trip_records
), silver AS (
  SELECT * FROM evaluated WHERE NOT should_quarantine
)
"""


def sparse_queue_sql(profile: SparseProfile = SPARSE_DEFAULT) -> str:
    """The sparse alert rules and queue order as SQL continuing ``OVER_EVALUATED_ROWS``."""
    p = profile
    return (SQL_DIR / "_sparse_queue_template.sql").read_text().format(
        min_periods=p.minimum_baseline_periods,
        min_baseline_trips=p.minimum_baseline_median_trips,
        min_trips=p.minimum_zone_hour_trips,
        min_fpm_trips=p.minimum_fare_per_mile_trips,
        min_payment_trips=p.minimum_payment_trips,
        z=p.robust_z_threshold,
        volume_rel=p.volume_relative_threshold,
        fare_rel=p.gross_fare_relative_threshold,
        duration_rel=p.duration_relative_threshold,
        fpm_rel=p.fare_per_mile_relative_threshold,
        tv=p.payment_tv_threshold,
        eps=p.payment_tv_tolerance,
    )


def _reads_evaluated(text: str) -> bool:
    return text.lstrip().startswith(",") or "FROM evaluated" in text or "FROM silver" in text


def _texts() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql")) if not p.name.startswith("_")}


def queries_over_tables() -> dict[str, str]:
    """SQL that needs the given tables alone."""
    return {name: text for name, text in _texts().items() if not _reads_evaluated(text)}


def queries_over_evaluated_rows() -> dict[str, str]:
    """SQL that also needs the view ``evaluated``."""
    out = {name: OVER_EVALUATED_ROWS + text for name, text in _texts().items() if _reads_evaluated(text)}
    out["sparse_review_queue"] = OVER_EVALUATED_ROWS + sparse_queue_sql()
    out["sparse_alert_counts"] = (
        "SELECT metric_name, count(*) AS alerts FROM (" + out["sparse_review_queue"] + ") q GROUP BY metric_name"
    )
    return out

# NaN is tested through its text form in this SQL: Parquet statistics leave NaN out of a column's
# value range, and DuckDB may fold isnan() to false from those statistics.
