"""Spark session settings and the shared scratch location.

Jobs that write intermediate or output tables need a folder that every
executor can reach.  They take it from the session's ``spark.checkpoint.dir``
(or the context's checkpoint directory) and never from a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings the jobs are designed for: adaptive execution re-plans joins from
# measured sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tillroll", **conf: str) -> SparkSession:
    """A session with the recommended settings, plus any given overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    ``spark.checkpoint.dir`` (or the context's checkpoint directory) is used
    as given.  Only a local-mode session without one gets a fresh temporary
    folder; on a cluster a missing setting is an error, since a folder local
    to one machine is not shared.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir to a location every executor can reach."
            )
        import tempfile

        root = tempfile.mkdtemp(prefix="tillroll-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def set_aside(rejected: DataFrame, purpose: str, path: str | None = None) -> None:
    """Write rejected rows to ``path``, or to a new folder in the shared scratch location."""
    rejected.write.parquet(path or scratch_dir(rejected.sparkSession, f"{purpose}-quarantine"))


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tillroll/{purpose}-{uuid.uuid4().hex[:12]}"


def side_by_side(job: Callable[[Item], Result], items: Iterable[Item], most: int = 8) -> list[Result]:
    """``job`` of each item, up to ``most`` at once, so that small Spark jobs don't wait for each other."""
    with ThreadPoolExecutor(most) as pool:
        return list(pool.map(job, items))
