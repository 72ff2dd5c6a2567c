"""File system helpers for the cluster's shared storage."""

import json
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and scratch tables, as named in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ledgerlake-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a new, empty folder inside the shared folder."""
    return make_folder(
        spark, f"{get_shared_folder(spark)}/ledgerlake_{uuid.uuid4().hex}"
    )


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it doesn't exist and return its fully qualified path (see :func:`qualify_path`)."""
    file_system, folder = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(folder)
    return folder.toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def has_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a non-empty folder."""
    file_system, folder = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(folder) and len(file_system.listStatus(folder)) > 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves the same way on every node."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
    file_system, folder = _resolve_hadoop_path(spark, path)
    entries = file_system.listStatus(folder) if file_system.isDirectory(folder) else ()
    return sorted(entry.getPath().getName() for entry in entries)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file without starting a Spark job."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.part"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{path} was written by another process")


class Journal:
    """An append-only log of small JSON records in a folder, numbered from 1. The latest is the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def __len__(self) -> int:
        return sum(
            name.endswith(".json") for name in list_folder(self._spark, self._folder)
        )

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if the journal is empty."""
        if not (sequence_number := len(self)):
            return {}
        file_system, path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/{sequence_number}.json"
        )
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def append(self, record: dict) -> int:
        """Append a record and return its sequence number."""
        sequence_number = len(self) + 1
        write_new_file(
            self._spark,
            f"{self._folder}/{sequence_number}.json",
            json.dumps(record, indent=2).encode(),
        )
        return sequence_number


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
