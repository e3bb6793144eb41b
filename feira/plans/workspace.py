"""Where jobs keep the tables they write: under the cluster's checkpoint folder.

The folder named by ``spark.checkpoint.dir`` is shared by all executors, so
tables written there survive the loss of any executor and cut long lineages.
It is read from the session. Only a local-mode session without one (every
executor then runs on this machine) gets a fresh temporary folder; on a cluster
the library never invents a machine-local folder.
"""

from __future__ import annotations

import hashlib
import json
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feira-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs that write tables need a "
                           "folder shared by all executors to keep them in")
    return root.rstrip("/")


def digest(*parts: object) -> str:
    """A short stable hash of JSON-able parts, used to name derived table folders."""
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


NAMESPACE_CONF = "feira.namespace"


def work_dir(spark: SparkSession, *names: str) -> str:
    """A folder under the checkpoint root for one job's tables.

    The optional session setting ``feira.namespace`` separates the tables of
    independent users of one checkpoint folder (a test run, a benchmark, a team).
    """
    namespace = spark.conf.get(NAMESPACE_CONF, None)
    parts = [checkpoint_root(spark), "feira", *([namespace] if namespace else []), *names]
    return "/".join(parts)


def stored(df: DataFrame) -> DataFrame:
    """Write the rows once to the checkpoint folder and go on from the copy.

    The copy survives the loss of any executor, and rows keep the partition they were in.
    """
    root = checkpoint_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint()
