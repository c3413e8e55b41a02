"""Run-wide settings: the business clock, the acting user and the scratch area.

Jobs stamp rows with ``as_of`` and audit rows with ``actor``. Both are captured once per run so
that every row of a run carries the same values. The defaults are a fixed clock and user, which
makes reruns reproducible; pass ``None`` to take the session's current time and user instead.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Fixed clock and user used when a caller does not give one (reproducible reruns).
DEFAULT_AS_OF = _dt.datetime(2024, 3, 5, 10, 0, 0)
DEFAULT_ACTOR = "tester"


def resolve_as_of(spark: SparkSession, as_of: _dt.datetime | None | str = "default") -> _dt.datetime:
    """The timestamp a run stamps on its rows, captured once on the driver."""
    if as_of == "default":
        return DEFAULT_AS_OF
    if as_of is None:
        return spark.sql("SELECT localtimestamp() AS t").first()["t"]
    if isinstance(as_of, str):
        return _dt.datetime.fromisoformat(as_of)
    return as_of


def resolve_actor(spark: SparkSession, actor: str | None = "default") -> str:
    """The user name a run writes into audit rows."""
    if actor == "default":
        return DEFAULT_ACTOR
    if actor is None:
        return spark.sql("SELECT current_user() AS u").first()["u"]
    return actor


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs put lineage cuts and, when no output folder is given, their outputs under it. The
    setting must come from the cluster; a job never invents a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; give the session a shared folder for checkpoints"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """The folder a job writes its tables into: ``out_dir`` or a fresh folder per run."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/ledgerloom-runs/{job}-{uuid.uuid4().hex[:12]}"
