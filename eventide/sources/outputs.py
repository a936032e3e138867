"""Several outputs written in one pass, which become visible together.

A run writes its rows below ``<folder>/rows/run=<id>``, one subfolder per
output. They count once the run stands in the table ``<folder>/runs``, a single
small file that is written last; what a failed run leaves behind is never read.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_run(rows: DataFrame, folder: str, outputs: dict[str, Column],
              progress: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Add `rows` to each of the `outputs` whose condition they meet, and return the run's id.

    `progress` makes the rows that `runs` gets out of those just written, for a
    later run to go on from. Without any such row the run adds nothing.
    """
    run = uuid4().hex
    path = f"{folder}/rows/run={run}"
    names = F.array_compact(F.array(*(F.when(condition, F.lit(name)) for name, condition in outputs.items())))
    rows.withColumn("output", F.explode(names)).write.partitionBy("output").parquet(path)
    spark = rows.sparkSession
    done = progress(spark.read.schema(rows.schema).parquet(path)) if progress else spark.range(1).select()
    done.withColumn("run", F.lit(run)).coalesce(1).write.mode("append").parquet(f"{folder}/runs")
    return run


def read_runs(spark: SparkSession, folder: str, columns: str = "") -> DataFrame:
    """`run` and the `columns` (SQL definitions) of the progress of all finished runs; no rows before the first one."""
    schema = StructType.fromDDL(", ".join(filter(None, [columns, "run string"])))
    try:
        return spark.read.schema(schema).parquet(f"{folder}/runs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_output(spark: SparkSession, folder: str, name: str, columns: str) -> DataFrame:
    """The `columns` (SQL definitions) of one output, from all finished runs."""
    wanted = StructType.fromDDL(columns)
    stored = StructType.fromDDL(f"{columns}, run string, output string")
    rows = spark.read.schema(stored).parquet(f"{folder}/rows").where(F.col("output") == name)
    return rows.join(read_runs(spark, folder).select("run").distinct(), "run", "left_semi").select(wanted.fieldNames())
