"""Saved models and search results, keyed by what they were computed from.

An entry's key is a fingerprint of the input tables (path, size and
modification time of each file, read through Hadoop's file system API so it
works for any shared store) and of this package's source, together with the
settings that produced it.
Entries are written once, to a unique temporary name first and then renamed
into place, so concurrent jobs never see half-written entries; changed input
or code gives a new key, so stale entries are never reused.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from stockpulse.session import shared_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it doesn't exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def replace_file(spark: SparkSession, folder: str, target: str) -> None:
    """Move the one data file of ``folder`` to ``target``, replacing it in one step."""
    fs, hfolder = _fs(spark, folder)
    source, = (s.getPath() for s in fs.listStatus(hfolder) if s.getPath().getName().startswith("part-"))
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    hpath = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(target))
    fs.mkdirs(hpath.getParent())
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(hpath.toUri(), conf).rename(fs.makeQualified(source), hpath, options)


@cache
def source_digest() -> str:
    """Hash of the package's own source files."""
    digest = hashlib.sha256()
    root = Path(__file__).parent
    for file in sorted(root.rglob("*.py")):
        digest.update(file.relative_to(root).as_posix().encode() + b"\0" + file.read_bytes())
    return digest.hexdigest()


def fingerprint(spark: SparkSession, data_dir: str, tables, *parts) -> str:
    """Hash of the code and the input files' names, sizes and times plus ``parts``."""
    digest = hashlib.sha256()
    digest.update(source_digest().encode())
    for table in sorted(tables):
        path = f"{data_dir.rstrip('/')}/{table}.parquet"
        fs, hpath = _fs(spark, path)
        found, statuses = fs.listFiles(hpath, True), []
        while found.hasNext():
            statuses.append(found.next())
        for st in sorted(statuses, key=lambda s: s.getPath().toString()):
            digest.update(f"{st.getPath().toString()}|{st.getLen()}|"
                          f"{st.getModificationTime()}".encode())
    for part in parts:
        digest.update(repr(part).encode())
    return digest.hexdigest()[:24]


def entry_path(spark: SparkSession, key: str, name: str) -> str:
    return f"{shared_root(spark).rstrip('/')}/registry/{key}/{name}"


def publish(spark: SparkSession, final_path: str, write) -> str:
    """Run ``write(tmp_path)`` and move the result to ``final_path`` if absent."""
    if exists(spark, final_path):
        return final_path
    tmp = f"{final_path}.tmp-{uuid.uuid4().hex[:12]}"
    write(tmp)
    fs, src = _fs(spark, tmp)
    _, dst = _fs(spark, final_path)
    if not fs.exists(dst):
        fs.mkdirs(dst.getParent())
        fs.rename(src, dst)
    return final_path
