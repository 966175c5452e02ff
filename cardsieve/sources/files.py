"""Path utilities and small JSON file I/O for any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession

from cardsieve.errors import JobError, MissingInputError


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders matching a path or glob pattern, sorted by path."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM to avoid one Py4J call per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    listing = spark._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\n")
    return sorted(listing.split("\n"))


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches anything."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or []) > 0


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError`` if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} was not found at {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified path, including the scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a completed temporary file to its final path."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve_path(spark, draft)[1], hadoop_path):
        raise JobError(f"{draft} could not be published as {path}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of the files in a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_at(spark: SparkSession, path: str) -> int:
    """When a file or folder last changed, in epoch milliseconds."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def read_json(spark: SparkSession, path: str):
    """Read and parse a small JSON file, such as model metadata or a report."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_document(spark: SparkSession, path: str, content) -> None:
    """Atomically overwrite a small JSON file, so readers never see a partial write."""
    fs, hadoop_path = _resolve_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    text = json.dumps(content, indent=2, default=str) + "\n"
    if fs.getScheme() not in ("file", "hdfs"):
        # Write directly on object stores, where uploads are atomic and a rename is a copy.
        temp_path = hadoop_path
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if temp_path is not hadoop_path:
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(temp_path, hadoop_path, options)
