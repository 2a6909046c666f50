"""Access-log analytics on Apache Spark.

The top-level API covers the common workflow from log files to a report. The subpackages provide the rest:

* ``functions``: Spark SQL expressions for IP addresses, timestamps, numbers, URLs and random sampling
* ``operators``: parsing, summaries, reports, rankings and other DataFrame building blocks
* ``analytics``: traffic, client, content, network and navigation analyses
* ``sources``: log files, report files and stored tables
* ``jobs``: batch jobs that read and write storage
* ``streaming``: jobs that incrementally update stored tables as log lines arrive
* ``plans``: predefined queries over a directory of Parquet tables
* ``llm``: operators that prepare documents as training data; optional, and not imported by other subpackages
"""

from logloom.jobs.reporting import analyze_logs, save_log_report
from logloom.operators.parsing import parse_lines, rejected_lines, valid_requests
from logloom.session import get_session
from logloom.sources.log_files import read_log_lines

__all__ = [
    "analyze_logs",
    "get_session",
    "parse_lines",
    "read_log_lines",
    "rejected_lines",
    "save_log_report",
    "valid_requests",
]
