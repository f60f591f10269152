"""Session settings the jobs are designed for.

``recommended_conf`` returns the settings as a dict so a cluster launcher
can merge them into its own; ``build_session`` applies them to a builder.
None of them is required for correct results except the UTC time zone and a
shared ``spark.checkpoint.dir`` for jobs that write.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    conf = {
        # Every time in the data is UTC; parsing and date arithmetic assume it.
        "spark.sql.session.timeZone": "UTC",
        # Adaptive execution: joins switch to broadcast only when a side's
        # measured size is below the threshold, skewed partitions (a marquee
        # bout, a popular fighter) are split, small shuffles are coalesced.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        # Captured pages are large strings: keep each Arrow batch sent to the
        # HTML-extraction UDFs to a bounded number of pages.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
        # Building wide projections makes thousands of Column calls; do not
        # capture a Python call site for each one.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(app: str = "boutlake", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (and ``extra`` on top)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**recommended_conf(shuffle_partitions), **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()
