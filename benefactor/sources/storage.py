"""Where jobs keep state and how they publish finished outputs.

State (stream checkpoints, merge progress, iteration snapshots) lives under
the shared folder the cluster names in ``spark.checkpoint.dir``; every
executor and a restarted driver can see it.  Only a local session without
that setting gets a fresh private folder, so tests run unchanged.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for a local session without it."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if context.getCheckpointDir() is None:
        if not root and not context.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set: jobs need a folder shared by all executors")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="benefactor-checkpoints-"))
    root = root or context.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable state folder for ``job`` over the given input locations.

    The same job over the same inputs finds its earlier progress again (so a
    restart resumes); other inputs get their own folder.
    """
    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{job}/{digest}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex}"


_scope: ContextVar[list[Stages] | None] = ContextVar("benefactor-temporary-tables", default=None)


class Stages:
    """Intermediate tables of one run, in a new folder under the checkpoint root.

    A written and reread table cuts the lineage, survives lost executors, and
    is a plain scan to the planner, so adaptive execution can split a join
    on it when one key is hot (it cannot when a side is an aggregation).
    A job's result may still read these tables: ``temporary_tables`` removes them
    once it is written.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = fresh_dir(spark, job)
        self._made: list[tuple[str, str]] = []
        self._count = 0
        scope = _scope.get()
        if scope is not None:
            scope.append(self)

    def keep(self, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        """Write ``df`` and return it as a table read back from storage."""
        path = f"{self.folder}/{name}-{self._count}"
        self._count += 1
        df.write.option("compression", compression).parquet(path)
        self._made.append((name, path))
        return self.spark.read.schema(df.schema).parquet(path)

    def renew(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``keep``; then delete earlier tables of that ``name``, which ``df`` may have read."""
        earlier = [path for made, path in self._made if made == name]
        kept = self.keep(df, name)
        self._delete(earlier)
        return kept

    def drop(self, *names: str) -> None:
        """Delete tables this run wrote and no longer reads."""
        self._delete([path for made, path in self._made if made in names])

    def drop_all(self) -> None:
        """Delete the run's folder with all its tables."""
        self._delete([self.folder])

    def _delete(self, paths: list[str]) -> None:
        for path in paths:
            fs, where = _fs(self.spark, path)
            fs.delete(where, True)
        self._made = [(name, path) for name, path in self._made if path not in paths]


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove the intermediate tables of all jobs started inside, when the block ends.

    Write or collect a job's result inside the block: it may read those tables.
    """
    made: list[Stages] = []
    token = _scope.set(made)
    try:
        yield
    finally:
        _scope.reset(token)
        for stages in made:
            stages.drop_all()


@contextmanager
def unsorted_parts(spark: SparkSession, parts: int) -> Iterator[None]:
    """Let partitioned writes inside the block keep a file open for each of at most ``parts`` parts.

    Otherwise every task sorts all its rows by part first, in memory.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    # A task that reaches this number goes back to sorting.
    spark.conf.set(key, str(parts + 1))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total length of the files under ``path`` (one listing, no data read)."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def file_version(spark: SparkSession, path: str) -> str:
    """Length and modification time of one file: they change when it is replaced."""
    fs, hpath = _fs(spark, path)
    status = fs.getFileStatus(hpath)
    return f"{status.getLen()}-{status.getModificationTime()}"


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def inputs_key(spark: SparkSession, *paths: str) -> list[str]:
    """What identifies inputs that a job follows over time, for ``work_dir``.

    A single file is another input once it is replaced; a folder stays the same as files arrive.
    """
    key = []
    for path in paths:
        key += [path] if is_folder(spark, path) else [path, file_version(spark, path)]
    return key


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


POINTER = "CURRENT"


def point_to(spark: SparkSession, folder: str, name: str) -> None:
    """Make ``name`` the current one of the versions in ``folder``, in one step."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    fs, written = _fs(spark, f"{folder}/{POINTER}-{uuid.uuid4().hex[:12]}")
    stream = fs.create(written, False)
    try:
        stream.write(bytearray(name.encode("utf-8")))
    finally:
        stream.close()
    rename = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    written = fs.makeQualified(written)
    target = fs.makeQualified(_fs(spark, f"{folder}/{POINTER}")[1])
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(written.toUri(), conf).rename(written, target, overwrite)


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the version in ``folder`` that ``point_to`` named last."""
    if not path_exists(spark, f"{folder}/{POINTER}"):
        return None
    return f"{folder}/{spark.read.text(f'{folder}/{POINTER}').first()[0]}"


def publish_folder(spark: SparkSession, staged: str, target: str) -> str | None:
    """Move a completely written folder into place with file-system renames.

    Readers of ``target`` never see a partial output.  A previous one is renamed aside
    first (the returned path), not deleted, so a stop between the two renames leaves
    both outputs, but none at ``target``.  ``point_to`` switches without that gap.
    """
    fs, target_path = _fs(spark, target)
    _, staged_path = _fs(spark, staged)
    parent = target_path.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    aside = None
    if fs.exists(target_path):
        aside = f"{target.rstrip('/')}.replaced-{uuid.uuid4().hex[:12]}"
        _, aside_path = _fs(spark, aside)
        if not fs.rename(target_path, aside_path):
            raise RuntimeError(f"could not move earlier output {target} aside")
    if not fs.rename(staged_path, target_path):
        raise RuntimeError(f"could not publish {staged} as {target}")
    return aside
