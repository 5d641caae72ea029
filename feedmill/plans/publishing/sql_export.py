"""Run a query from a SQL file and export the result."""

from __future__ import annotations

from importlib.resources import files
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feedmill.operators.frames import materialize
from feedmill.sinks.csv import CSV_OPTIONS
from feedmill.sources.tables import list_available_feeds, read_feed_tables
from feedmill.workspace import Workspace

CONTROL_TOTALS_SQL_PATH = files(__package__) / "daily_control_totals.sql"


def sql_file_export(
    spark: SparkSession,
    data_dir: str,
    workspace_dir: str | None = None,
    *,
    sql_file: str | None = None,
    output: str | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Run the Spark SQL query in `sql_file` and write its result as delimited text.

    The warehouse tables in `data_dir` are registered as temporary views. `sql_file` defaults to the
    daily transaction control totals query. `output` must not exist yet and defaults to a new
    directory under `exports/`.
    """
    sql_path = Path(sql_file) if sql_file else CONTROL_TOTALS_SQL_PATH
    if not sql_path.is_file():
        raise FileNotFoundError(f"There is no SQL file {sql_path}")
    for feed, df in read_feed_tables(
        spark, data_dir, list_available_feeds(spark, data_dir)
    ).items():
        df.createOrReplaceTempView(feed.table)
    try:
        result_df = materialize(spark.sql(sql_path.read_text(encoding="utf-8")))
    except AnalysisException as error:
        raise ValueError(
            f"The statement in {sql_path} is faulty: {error.getMessage()}"
        ) from error
    output_dir = output or Workspace(spark, workspace_dir).new_output("exports")
    result_df.write.options(**CSV_OPTIONS).csv(output_dir, sep=delimiter)
    return result_df
