"""Path checks through the Hadoop file system of the session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one visible entry."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def complete_folders(spark: SparkSession, path: str, pattern: str, inner: str) -> list[tuple[str, str]]:
    """Names of folders matching ``path/pattern/inner`` whose outer folder Spark has marked as fully written."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())

    def matches(glob: str) -> list:
        return list(fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, glob)) or [])

    done = {status.getPath().getParent().getName() for status in matches(f"{pattern}/_SUCCESS")}
    found = [(status.getPath().getParent().getName(), status.getPath().getName()) for status in matches(f"{pattern}/{inner}")]
    return [names for names in found if names[0] in done]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Callers pass only folders that they wrote themselves in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def read_back(spark: SparkSession, path: str, schema: str):
    """Stored rows under ``path`` with a declared schema; no rows if none were written.

    Partition columns in ``schema`` come from the folder names.
    """
    if not has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
