"""Where jobs write, and the few file-system calls they need.

Outputs go under the folder the session names in ``spark.checkpoint.dir``,
which on a cluster is shared storage every executor can reach. Only a local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_OUTPUT_SUBDIR = "longdoc"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for job outputs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="longdoc-"))
    return sc.getCheckpointDir().rstrip("/")


def home_dir(spark: SparkSession) -> str:
    """The folder that outlives the session, where jobs keep outputs and progress.

    ``spark.longdoc.home`` names it, else ``spark.checkpoint.dir`` does. (Spark
    puts a new folder below the latter for each session; that one is no home.)
    """
    folder = spark.conf.get("spark.longdoc.home", None) or spark.conf.get("spark.checkpoint.dir", None)
    return folder.rstrip("/") if folder else work_dir(spark)


def job_path(spark: SparkSession, *parts: str) -> str:
    """The path at which a named job finds its progress again, also in a later session."""
    return "/".join([home_dir(spark), _OUTPUT_SUBDIR, *parts])


def output_path(spark: SparkSession, *parts: str) -> str:
    """A new path for one run's output; results of earlier runs stay readable."""
    return job_path(spark, *parts, new_version())


def scope_of(source: str) -> str:
    """A short stable name for an input folder, so outputs of different inputs never mix."""
    import hashlib

    return "in-" + hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


# Paths handed out inside the open ``scratch`` blocks, one list per block.
_scratch: list[list[str]] = []


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path for what one run of a job needs on the way."""
    path = job_path(spark, *parts, uuid.uuid4().hex)
    if _scratch:
        _scratch[-1].append(path)
    return path


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that jobs make inside this block at its end.

    Results are computed only when they are used, and may read those tables: write
    or collect them inside the block. Outputs of jobs stay.
    """
    _scratch.append([])
    try:
        yield
    finally:
        for path in _scratch.pop():
            delete_own(spark, path)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty if it is missing."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def file_stamps(spark: SparkSession, path: str) -> dict[str, str]:
    """Size and time of change of a file, or of each file directly inside a folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return {}
    return {s.getPath().getName(): f"{s.getLen()}-{s.getModificationTime()}" for s in fs.listStatus(p)}


def input_state(spark: SparkSession, path: str) -> str:
    """A digest of the input's files, which changes when one is added, replaced or removed."""
    import hashlib

    return hashlib.sha256(repr(sorted(file_stamps(spark, path).items())).encode("utf-8")).hexdigest()


def stream_path(spark: SparkSession, source: str, *parts: str) -> str:
    """Where a stream over the files at ``source`` keeps its progress.

    File streams remember names only. Where a file that an earlier run read has
    been replaced or removed, the stream starts afresh at a new path.
    """
    import json

    base = job_path(spark, *parts)
    found = file_stamps(spark, source)
    starts = sorted(n for n in list_names(spark, base) if n.startswith("v="))
    if starts:
        seen = json.loads(read_text_file(spark, f"{base}/{starts[-1]}/_files.json") or "{}")
        if any(found.get(name) != stamp for name, stamp in seen.items()):
            starts = []
    path = f"{base}/{starts[-1] if starts else new_version()}"
    write_text_file(spark, f"{path}/_files.json", json.dumps(found))
    return path


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file (markers and pointers)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, spark._jvm.org.apache.hadoop.fs.Path(dst)))


def joins_files(spark: SparkSession, path: str) -> bool:
    """Whether several tasks can write one file at ``path``: in a folder that every machine mounts.

    Stores such as S3 or HDFS take a file from one writer only.
    """
    fs, _ = _fs(spark, path)
    return fs.getUri().getScheme() == "file"


def join_parts(spark: SparkSession, folder: str) -> None:
    """Make one file of the part files that this run wrote to ``folder``, in the order of their tasks.

    Each part is copied to its place in the new file by a task of its own.
    """
    fs, p = _fs(spark, folder)
    found = [s for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")] if fs.exists(p) else []
    if len(found) < 2:
        return
    found.sort(key=lambda s: (int(s.getPath().getName().split("-")[1].split(".")[0]), s.getPath().getName()))
    joined = spark._jvm.org.apache.hadoop.fs.Path(p, "_joined")
    target, start, copies = joined.toUri().getPath(), 0, []
    for part in found:
        copies.append((part.getPath().toUri().getPath(), start))
        start += part.getLen()

    def copy(part: tuple[str, int]) -> None:
        import os
        import shutil

        source, start = part
        with open(source, "rb") as lines, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as out:
            out.seek(start)
            shutil.copyfileobj(lines, out, 1 << 20)

    spark.sparkContext.parallelize(copies, len(copies)).foreach(copy)
    if fs.getFileStatus(joined).getLen() != start:
        raise OSError(f"{target} is incomplete")
    for part in found:
        fs.delete(part.getPath(), False)
    fs.rename(joined, found[0].getPath())


def publish_part(spark: SparkSession, staging: str, target: str) -> None:
    """Move what this run wrote to ``staging`` to the one file ``target``, which must be new."""
    if exists(spark, target):
        raise FileExistsError(f"{target} exists; write to a new file")
    join_parts(spark, staging)
    parts = [n for n in list_names(spark, staging) if n.startswith("part-")]
    if parts:
        rename(spark, f"{staging}/{parts[0]}", target)
    else:
        write_text_file(spark, target, "")
    delete_own(spark, staging)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging output)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def commit_pointer(spark: SparkSession, table_root: str, version: str) -> None:
    """Point a versioned table at a finished version.

    Each commit adds a pointer file ``_POINTER.<version>``: written under a
    staging name, then renamed, so a reader sees a pointer only once it is
    complete. Nothing is overwritten or deleted; the greatest pointer wins, so
    version names must sort in commit order.
    """
    if exists(spark, f"{table_root}/_POINTER.{version}"):
        return
    staging = f"{table_root}/_staging_pointer.{uuid.uuid4().hex}"
    write_text_file(spark, staging, version)
    rename(spark, staging, f"{table_root}/_POINTER.{version}")


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """The newest committed version of a versioned table, or None."""
    pointers = sorted(n for n in list_names(spark, table_root) if n.startswith("_POINTER.") and not n.endswith(".crc"))
    return pointers[-1][len("_POINTER.") :] if pointers else None


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    import time

    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
