"""The sweep over stored profiles against the detectors run with one profile at a time; ordered CSV parts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from peerwatch.operators import alerts as A
from peerwatch.sources.sinks import write_csv


def test_csv_parts_hold_the_rows_in_order(spark, scratch):
    path = write_csv(spark.range(5000).select((F.col("id") * 37 % 5000).alias("rank"), F.lit('a "b", c').alias("note")), f"{scratch}/queue", ["rank"])
    lines = []
    for name in sorted(n for n in os.listdir(path) if n.endswith(".csv")):
        with open(f"{path}/{name}") as part:
            header, *rows = part.read().splitlines()
        assert header == "rank,note"
        lines += rows
    assert [int(line.split(",")[0]) for line in lines] == list(range(5000))
    assert lines[0] == '0,"a ""b"", c"'
