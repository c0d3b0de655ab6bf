"""Spark session setup for the CLI.

The library runs in any classic session. Spark Connect is not supported, because file listings
and input sizes require direct JVM access.
"""

import io
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from therapyflow.sources.files import TemporaryFolder
from therapyflow.sources.scratch import get_scratch_root

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job compiles more stages than the default cache holds, and the jobs share many of them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming queries keep per-patient and per-claim state, which outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def start_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The cluster configures master, memory and `spark.checkpoint.dir`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, unless it was submitted as an archive."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _SHIPPED_CONTEXTS or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    zip_path = (
        TemporaryFolder(get_scratch_root(spark), "therapyflow-code")
        / "therapyflow-code.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())
    _SHIPPED_CONTEXTS.add(spark.sparkContext)
