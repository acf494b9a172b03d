"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from contextlib import closing
from itertools import islice
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in Spark's file listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, such as a marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_text`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def row_group_sizes(spark: SparkSession, parquet_file: str) -> list[int]:
    """Return the row count of each row group, read from the Parquet file's footer."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    _, hadoop_path = _get_fs_and_path(spark, parquet_file)
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return [row_group.getRowCount() for row_group in reader.getRowGroups()]


def get_input_files(df: DataFrame, most: int) -> list[str]:
    """Return the URIs of up to `most` input files of `df`."""
    return list(islice(df._jdf.inputFiles(), most))


def input_files_df(df: DataFrame) -> DataFrame:
    """Return one `uri` row per input file of `df`. The file list is already in the JVM and is not copied to Python."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a scan in bytes. It is based on file sizes, so no data is read."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


class ManagedFolder:
    """A folder with a unique random name. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self._spark = spark
        self._path = f"{parent.rstrip('/')}/{purpose}-{uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)
