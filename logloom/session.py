"""SparkSession factory for the CLI, tests and notebooks.

The library works with any session and preserves its configuration; results do not depend on the session time
zone or ANSI mode. Keep adaptive query execution enabled (the default), since it handles skewed joins.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set, otherwise on the spark-submit master."""
    builder = SparkSession.builder.appName("logloom")
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
        builder = builder.config(
            "spark.sql.sources.parallelPartitionDiscovery.parallelism", local_cores
        )
        # Logs compress well, so even a file of a few megabytes is worth splitting across cores.
        builder = builder.config("spark.sql.files.openCostInBytes", "512k")
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()
