"""List, read, write and rename files in executor tasks, on any file system the session can access.

Spark's built-in sources list files and its writers rename them on the driver, and Python workers have no Hadoop client.
These steps are therefore ``mapPartitions`` functions in ``TaskFiles.java``, which use the session's Hadoop
configuration and credentials. On first use they are compiled with Spark's bundled compiler and added to the session.
"""

import hashlib
import io
import threading
import zipfile
from importlib.resources import files
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

from py4j.java_gateway import JavaObject
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_compile_cache: WeakKeyDictionary[SparkContext, tuple[JavaObject, bytes]] = (
    WeakKeyDictionary()
)
_sessions_with_jar: WeakSet[SparkSession] = WeakSet()
_compile_lock = threading.Lock()


def _add_jar(spark: SparkSession, jar_bytes: bytes) -> None:
    """Distribute a JAR from the driver to all executors, including replacements for lost executors."""
    jar_name = f"edgewise-task-files-{hashlib.sha256(jar_bytes).hexdigest()[:16]}.jar"
    if spark.conf.get("spark.sql.artifact.isolation.enabled") == "true":
        spark._jsparkSession.addArtifact(jar_bytes, jar_name)
        return
    # Without isolation, every stream would register a copy of the artifact that later executors could no longer fetch.
    if not (
        jar_path := Path(SparkFiles.getRootDirectory(), "edgewise-jars", jar_name)
    ).exists():
        jar_path.parent.mkdir(exist_ok=True)
        jar_path.write_bytes(jar_bytes)
        spark._jsc.addJar(str(jar_path))


def _compile_helpers(spark: SparkSession) -> tuple[JavaObject, bytes]:
    """Compile ``TaskFiles.java`` and return the step factory and a JAR of the compiled classes."""
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    jar_buffer = io.BytesIO()
    compiler.cook(files("edgewise").joinpath("TaskFiles.java").read_text())
    with zipfile.ZipFile(jar_buffer, "w") as archive:
        for class_name, bytecode in sorted(compiler.getBytecodes().items()):
            archive.writestr(
                zipfile.ZipInfo(f"{class_name.replace('.', '/')}.class"), bytecode
            )
    return (
        compiler.getClassLoader().loadClass("edgewise.TaskFiles").newInstance(),
        jar_buffer.getvalue(),
    )


def _steps(spark: SparkSession) -> JavaObject:
    with _compile_lock:
        if spark.sparkContext not in _compile_cache:
            _compile_cache[spark.sparkContext] = _compile_helpers(spark)
        step_factory, jar_bytes = _compile_cache[spark.sparkContext]
        if spark not in _sessions_with_jar:
            _add_jar(spark, jar_bytes)
            _sessions_with_jar.add(spark)
        return step_factory


def _run_jvm_step(
    df: DataFrame, schema: StructType, step_name: str, *args: str | int
) -> DataFrame:
    spark = df.sparkSession
    jvm_session = df.sparkSession._jsparkSession
    partition_func = getattr(_steps(spark), step_name)(
        jvm_session.sessionState().newHadoopConf(), *args
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.row(
        jvm_session.parseDataType(schema.json())
    )
    return DataFrame(df._jdf.mapPartitions(partition_func, encoder), spark)


def _add_jvm_column(
    df: DataFrame, input_cols: list[str], column_ddl: str, step_name: str
) -> DataFrame:
    reordered_df = df.select(
        *input_cols, *(name for name in df.columns if name not in input_cols)
    )
    return _run_jvm_step(
        reordered_df,
        StructType([*reordered_df.schema, *StructType.fromDDL(column_ddl)]),
        step_name,
    )


def list_folders(folders_df: DataFrame, name_pattern: str, budget: int) -> DataFrame:
    """List ``path, millis, n_bytes`` for files whose names fully match ``name_pattern``, streaming page by page.

    Paths in ``folders_df`` must end in a slash. Each task recurses into subfolders until it has seen ``budget``
    entries. Unvisited subfolders are returned with only ``path`` set.
    """
    schema = StructType.fromDDL("path string, millis bigint, n_bytes bigint")
    return _run_jvm_step(
        folders_df.select("path"), schema, "lister", name_pattern, budget
    )


def read_lines(ranges_df: DataFrame) -> DataFrame:
    """Add a binary ``content`` column with the complete lines of each ``path`` that begin in ``[start, end)``."""
    return _add_jvm_column(
        ranges_df, ["path", "start", "end"], "content binary", "reader"
    )


def write_staged(contents_df: DataFrame, staging_dir: str) -> DataFrame:
    """Stage the binary ``content`` of consecutive rows sharing a ``file``. Return ``file, staged, n_bytes, crc32``.

    ``staged`` is a unique name in ``staging_dir``, which must exist, so task attempts never touch each other's files.
    """
    schema = StructType.fromDDL(
        "file string, staged string, n_bytes bigint, crc32 bigint"
    )
    return _run_jvm_step(
        contents_df.select("file", "content"), schema, "writer", staging_dir
    )


def move_files(moves_df: DataFrame) -> DataFrame:
    """Rename each ``path`` that is a file to ``target``. Add ``arrived``, true if a file is there. Safe to retry."""
    return _add_jvm_column(moves_df, ["path", "target"], "arrived boolean", "mover")


def add_checksums(paths_df: DataFrame) -> DataFrame:
    """Add ``found_crc32``, which is null if ``path`` is not a readable file."""
    return _add_jvm_column(paths_df, ["path"], "found_crc32 bigint", "checker")
