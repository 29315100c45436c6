"""Where jobs keep the tables they write, and the session settings the library relies on.

Written tables (stores, quarantines, stream progress) live under the shared folder that the cluster
names in ``spark.checkpoint.dir``, so that every executor sees them and a lost executor's work can be
recomputed from them. Only a local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the session: the checkpoint folder, set up locally when the cluster names none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="awardlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_root(spark), "awardlens", job, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Later steps start from the stored rows, and Spark knows their size in bytes when it chooses a join.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder of ``job`` over the tables in ``source``: the same in every run, so a rerun finds the last one."""
    return os.path.join(shared_root(spark), "awardlens", job, hashlib.sha256(source.encode()).hexdigest()[:16])


def continued_batch(spark: SparkSession, root: str, batches: str, batch_id: int) -> int:
    """Number of a micro-batch over the whole life of the tables under ``root``.

    A streaming query whose progress starts anew counts its batches from 0 again. So each batch of each query (told
    apart by its id, which its progress folder keeps) gets the next free number when it first comes, and the same one
    when it is repeated. Numbers are noted as folder names under ``root/queries``; ``batches`` holds those already
    stored (folders ``batch_id=<n>``).
    """
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    own = f"{query}_{int(batch_id)}"
    jvm = spark.sparkContext._jvm
    noted, stored = (jvm.org.apache.hadoop.fs.Path(p) for p in (os.path.join(root, "queries"), batches))
    fs = noted.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = lambda path: [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    known = {of: int(number) for number, _, of in (name.partition("_") for name in names(noted))}
    if own not in known:
        numbers = [int(n.partition("=")[2]) for n in names(stored) if n.startswith("batch_id=")]
        known[own] = max([*numbers, *known.values()], default=-1) + 1
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(noted, f"{known[own]}_{own}"))
    return known[own]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))
