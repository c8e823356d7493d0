"""Small file-system operations through Hadoop's FileSystem API.

Going through the JVM's FileSystem keeps the same code working on local
disk, HDFS and object stores configured for the session.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Whole content of a small text file, or None if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` so readers see the old or the new file, never a part.

    The content goes to a uniquely named sibling first and is then renamed
    over the target.
    """
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    replace(spark, tmp.toString(), path)


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` over ``dst`` in one step, so that ``dst`` never goes missing."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if fs.getUri().getScheme() == "file":
        source, target = s.toUri().getPath(), d.toUri().getPath()
        for path in (target, source):  # checksums of the old content would not fit the new
            checksum = os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc")
            if os.path.exists(checksum):
                os.remove(checksum)
        os.replace(source, target)
        return
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(s), fs.makeQualified(d), options)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder or file that this library created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
