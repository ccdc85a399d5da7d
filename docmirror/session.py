"""Spark session settings the jobs rely on.

All instants are handled in UTC: the jobs pin the session time zone so that
formatting and day bucketing never depend on the machine's zone.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Session settings for running the jobs: adaptive execution (runtime
#: re-planning, partition coalescing, skew-join splitting), UTC session zone,
#: Arrow for pandas exchange, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


#: For the tables that jobs write: ids are hex digits, which this codec halves and Spark's default leaves as they are.
COMPRESSION = "zstd"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "docmirror", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_conf(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                 max_split_bytes: int = 256 * 1024 * 1024) -> dict:
    """Settings sized for an input of ``input_bytes`` on a cluster.

    The initial shuffle width gives each reducer about ``partition_bytes``
    of input (adaptive execution then coalesces small partitions and splits
    skewed ones toward the same advisory size); scans split files at
    ``max_split_bytes``.
    """
    shuffle = max(200, -(-input_bytes // partition_bytes))
    conf = dict(DEFAULT_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(max_split_bytes),
    })
    return conf


def prepare_session(spark: SparkSession) -> None:
    """Prepare a session for the jobs.

    Pins the session time zone to UTC (every instant in the jobs is UTC), lets
    JSON objects repeat a key, and makes sure Python workers can import this package (see :func:`ship_package`).
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ship_package(spark)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per Spark context (``addPyFile``).

    The stemmers and the bulk writer run in Python workers, which import the
    package; a cluster that does not have it installed gets it this way.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="docmirror-pkg-")
    path = os.path.join(out_dir, "docmirror.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and scratch tables.

    Uses the cluster's ``spark.checkpoint.dir``.  A local session may leave it
    unset: a fresh folder is then created and registered.  On a cluster that is an
    error, since every machine would write to a disk of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="docmirror-")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work folder."""
    base = work_dir(spark)
    stamp = f"{name}-{os.getpid()}-{next(_COUNTER)}-{int.from_bytes(os.urandom(4), 'big'):08x}"
    return base.rstrip("/") + "/" + stamp


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return it as a table.

    Later steps read the written rows, so nothing above is computed twice, a
    lost executor costs only its own tasks, and row-dependent choices stay fixed.
    """
    prepare_session(df.sparkSession)
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _counter():
    n = 0
    while True:
        n += 1
        yield n


_COUNTER = _counter()


def literal_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small table of literal rows, built JVM-side (no Python tasks run for it)."""
    if not rows:
        return spark.range(0).select([F.lit(None).cast(f.dataType).alias(f.name)
                                      for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                          for v, f in zip(r, schema.fields)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
