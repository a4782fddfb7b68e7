"""Where jobs keep their tables and checkpoints, and temporary session settings.

Jobs never pick a machine-local folder. Tables go under the root named by
the ``strata.store.root`` setting, or else under the session's warehouse
directory, which on a cluster is shared storage. Lineage is cut with
``DataFrame.checkpoint`` in the folder the cluster names in
``spark.checkpoint.dir``; only when that is unset does a job choose one,
inside its store.
"""

from __future__ import annotations

import hashlib
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

STORE_ROOT_CONF = "strata.store.root"

LAYERS = ("bronze", "silver", "gold")


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


@dataclass(frozen=True)
class TableStore:
    """Folder layout of the layered tables of one deployment.

    ``<root>/<layer>/<table>`` holds a table as a Parquet folder.
    """

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def layer_path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def scratch(self, name: str) -> str:
        """A named working folder inside the store (staging, stream state)."""
        return f"{self.root}/_work/{name}"


def store_for(spark: SparkSession, source_dir: str, job: str) -> TableStore:
    """The table store of one job over ``source_dir``.

    Each source and job has its own, so jobs that run at the same time never
    overwrite tables that another one reads. To let several jobs build one
    set of tables, pass them one :class:`TableStore` instead.
    """
    base = spark.conf.get(STORE_ROOT_CONF, None) or f"{warehouse_dir(spark)}/strata"
    return TableStore(f"{base.rstrip('/')}/{_digest(source_dir.rstrip('/'))}/{job}")


def checkpoint_dir(spark: SparkSession, store: TableStore | None = None) -> str:
    """The session's checkpoint folder, choosing one in the store if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = store.root if store is not None else f"{warehouse_dir(spark)}/strata"
    sc.setCheckpointDir(f"{base}/_checkpoints")
    return sc.getCheckpointDir()


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply session settings for the duration of a block, then restore them."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
