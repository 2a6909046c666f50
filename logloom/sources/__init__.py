"""I/O for log files, report files, Parquet tables and scratch directories."""
