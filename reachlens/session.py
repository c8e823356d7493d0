"""Session helpers: building a session and locating shared state folders."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def build_session(app_name: str = "reachlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and the Spark UI off."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[str, str] = {}


def state_root(spark: SparkSession) -> str:
    """Shared folder for job state: the session's ``spark.checkpoint.dir``.

    The configured folder is used as is (not the per-application subfolder
    Spark derives from it), so state survives restarts. On a cluster it must
    be set to shared storage. Only a local-mode session without the setting
    gets a temporary folder, made once per application and also registered
    as its checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
    app = sc.applicationId
    if app not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="reachlens-state-")
        sc.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


# Layout version of the state folders; a new layout gets new folders, so a
# job never reads state written in an older layout.
STATE_VERSION = "v5"


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """State folder of ``job`` for input ``source``, stable across runs."""
    place = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:16]
    return os.path.join(state_root(spark), "reachlens", STATE_VERSION, job, digest)
