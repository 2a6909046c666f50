"""Read and write reports as pretty-printed JSON, preserving null fields and empty arrays."""

from os import fspath

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.sql import named_columns, quote_identifiers
from logloom.sources.filesystem import Location, StoragePath
from logloom.sources.outputs import overwrite_output

# Reports are nested three levels deep: an array, its elements and their fields.
_DOCUMENT_DEPTH = 3


def write_report(report_df: DataFrame, path: Location) -> None:
    """Write a one-row report to a single file, atomically replacing any existing file."""
    document = report_df.selectExpr(_to_json_expr(report_df.columns)).first()[0]
    StoragePath(report_df.sparkSession, path).replace_text(document + "\n")


def write_reports(
    reports_df: DataFrame, output_path: Location, partition_col: str
) -> None:
    """Write each row's report to its own ``<partition_col>=<value>`` directory, overwriting previous output."""
    report_cols = [column for column in reports_df.columns if column != partition_col]
    documents_df = reports_df.select(
        partition_col, *named_columns(document=_to_json_expr(report_cols))
    )
    overwrite_output(documents_df, output_path, "text", partition_by=partition_col)


def read_reports(spark: SparkSession, path: Location, schema: str) -> DataFrame:
    """Read saved reports with the given schema, failing on malformed JSON."""
    return spark.read.json(fspath(path), schema=schema, multiLine=True, mode="FAILFAST")


def read_report_values(spark: SparkSession, path: Location) -> DataFrame:
    """Flatten a saved report into one ``(json_path, json_type, json_value)`` row per number, string or null.

    No schema is applied, so the result shows exactly what an external consumer would find in the file.
    """
    nodes_df = spark.read.text(fspath(path), wholetext=True).selectExpr(
        "string(NULL) AS json_path", "parse_json(value) AS node"
    )
    for _ in range(_DOCUMENT_DEPTH):
        nodes_df = nodes_df.selectExpr("""inline(coalesce(
                transform(map_entries(try_cast(node AS MAP<STRING, VARIANT>)), member ->
                    struct(concat_ws('.', json_path, member.key) AS json_path, member.value AS node)),
                transform(try_cast(node AS ARRAY<VARIANT>), (element, index) ->
                    struct(concat(json_path, '[', string(index), ']') AS json_path, element AS node)),
                array(struct(json_path, node))))""")
    return nodes_df.select(
        "json_path",
        *named_columns(
            json_type="""CASE WHEN string(node) IS NULL THEN 'null'
                              WHEN schema_of_variant(node) = 'STRING' THEN 'string'
                              ELSE 'number' END""",
            json_value="string(node)",
        ),
    )


def _to_json_expr(columns: list[str]) -> str:
    return f"to_json(struct({quote_identifiers(*columns)}), map('pretty', 'true', 'ignoreNullFields', 'false'))"
