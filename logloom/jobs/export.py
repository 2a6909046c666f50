"""Export typed requests as log files, for tools that only read raw logs."""

from pyspark.sql import DataFrame

from logloom.functions.log_format import log_line
from logloom.functions.sql import named_columns
from logloom.sources.filesystem import Location
from logloom.sources.log_files import write_log_lines


def export_logs(requests: DataFrame, output: Location) -> None:
    """Write one combined-format line per request, partitioned by server, overwriting existing output.

    A high-volume server's lines are split across several files, so data skew does not stall the job.
    """
    lines = requests.select("host_id", *named_columns(raw_line=log_line()))
    write_log_lines(lines, output, apart_by="host_id")
