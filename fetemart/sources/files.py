"""File system operations that Spark's readers and writers do not provide. They work on any Hadoop URI."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor

from fetemart.operators.frames import union_all


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as a single string, since a streaming table may have thousands of commits.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.splitlines())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def compute_fingerprints(spark: SparkSession, paths: Sequence[str]) -> dict[str, int]:
    """Hash the paths, sizes and modification times of the data files at or below each path.

    Paths with no data files are omitted. Spark lists the files, in parallel if there are many, without opening them.
    """
    if not paths:
        return {}
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    hashes_df = union_all(
        reader.load(path).selectExpr(
            f"{index} AS place", "xxhash64(path, length, modificationTime) AS hash"
        )
        for index, path in enumerate(paths)
    )
    return {
        paths[index]: fingerprint
        for index, fingerprint in hashes_df.groupBy("place")
        .agg(bit_xor("hash"))
        .collect()
    }
