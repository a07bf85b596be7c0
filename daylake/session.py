"""Storage locations derived from the session.

Jobs that write (zones, tables, streaming checkpoints) default to a fresh folder under the shared folder
the cluster names in ``spark.checkpoint.dir``; a caller can always pass its own root instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session; raises when none is set."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass an explicit storage root")
    return d.rstrip("/")


def fresh_root(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/daylake/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``Dataset.checkpoint`` usable: adopt the configured folder when the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def write_text(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Write one small file through the Hadoop file system of its path."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(content.encode() if isinstance(content, str) else content))
    out.close()


def ship_package(spark: SparkSession) -> None:
    """Make ``daylake`` importable by the Python workers of the session's executors (once per context).

    Deployments usually pass the package with ``--py-files``; this does the same at run time by zipping
    the package into the shared checkpoint folder and adding it with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_daylake_shipped", False):
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = f"{fresh_root(spark, 'pyfiles')}/daylake.zip"
    write_text(spark, target, buf.getvalue())
    sc.addPyFile(target)
    sc._daylake_shipped = True
