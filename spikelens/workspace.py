"""Where jobs keep what they store: panels, datasets, models, logs, stores.

Stored outputs live under the shared folder that the cluster names in
``spark.checkpoint.dir``; the same folder backs ``DataFrame.checkpoint()``.
A job never invents a cluster path: when the setting is missing on a
cluster the job fails and asks for it. Only a local-mode session without
the setting gets a fresh private folder (as tests and notebooks do).
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import re
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "spikelens.store.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if missing in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # Spark appends a per-application sub-folder; keep stores beside it.
        return posixpath.dirname(current.rstrip("/"))
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="spikelens-")
    sc.setCheckpointDir(folder)
    return folder


def store_root(spark: SparkSession) -> str:
    """Root of all stored outputs: ``spikelens.store.dir`` or ``<checkpoint dir>/spikelens``.

    Stores are kept per library version, so that a new version never resumes
    a stream checkpoint or a stage written by an older one.
    """
    from spikelens import __version__

    explicit = spark.conf.get(STORE_CONF, None)
    if explicit:
        checkpoint_dir(spark)
        return posixpath.join(explicit.rstrip("/"), f"v{__version__}")
    return posixpath.join(checkpoint_dir(spark), "spikelens", f"v{__version__}")


class Workspace:
    """Named locations of the stored tables of one input collection.

    ``Workspace.for_inputs(spark, tables_dir)`` keeps the outputs of different
    input folders apart, so that a dataset built from one folder is never
    scored with a model trained on another.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, tables_dir: str) -> "Workspace":
        absolute = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
        tag = re.sub(r"[^A-Za-z0-9_.-]", "_", posixpath.basename(absolute.rstrip("/")))
        digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
        return cls(posixpath.join(store_root(spark), f"{tag}-{digest}"))

    def path(self, *parts: str) -> str:
        return posixpath.join(self.root, *parts)

    @property
    def panel(self) -> str:
        return self.path("panel_csv")

    @property
    def dataset(self) -> str:
        return self.path("dataset")

    @property
    def model(self) -> str:
        return self.path("model")

    @property
    def prediction_log(self) -> str:
        return self.path("prediction_log")

    @property
    def event_store(self) -> str:
        return self.path("event_store")

    @property
    def observation_store(self) -> str:
        return self.path("observation_store")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def reports(self) -> str:
        return self.path("reports")


def materialise(df):
    """``df`` written to the shared checkpoint folder and read back, cutting its lineage.

    Used where a result is read more than once, or where a later write
    replaces the files it was computed from. Unlike a local checkpoint it
    survives the loss of executors.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Spark deletes the shuffle files and checkpoints of frames that are gone only after the driver
    # has collected its garbage, which a driver with little to do rarely does by itself.
    spark.sparkContext._jvm.System.gc()
    return df.checkpoint(eager=True)
