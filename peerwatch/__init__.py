"""peerwatch: data-quality checks and explainable anomaly review for trip-record tables on Spark.

The library validates raw trip records against a typed contract, splits them into a clean table
and a quarantine with reasons, rolls clean trips up into zone-hour cells, compares each cell with
the same zone, weekday and hour on other dates (median, MAD and distribution distances), and
produces a short review queue whose every alert links back to the rows behind it.

Every step is a ``DataFrame -> DataFrame`` function, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
