"""An embedded Silver database for local mode.

It uses Derby, which is bundled with Spark. It opens no port and is accessible only to the process
that created it.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

from tillroll.sources.folders import create_scratch_folder

# The data is discarded with the session, so disk syncs are disabled. Concurrent Derby writers
# contend on the same table, so writes are serialized with a table lock.
_BOOT_PROPERTIES = {
    "derby.system.durability": "test",
    "derby.storage.logSwitchInterval": "100000000",
    "derby.storage.checkpointInterval": "100000000",
    "derby.storage.logBufferSize": "4194304",
    "derby.storage.pageCacheSize": "16000",
    "derby.storage.sortBufferMax": "1000000",
    "derby.storage.indexStats.auto": "false",
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "3600",
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
}
_boot_lock = threading.Lock()


def create_embedded_database(spark: SparkSession) -> str:
    """Create an empty database, in scratch space if local or else in memory; return its JDBC URL."""
    scheme, _, folder = create_scratch_folder(spark).partition(":")
    location = (
        f"{folder}/silver" if scheme == "file" else f"memory:silver_{uuid.uuid4().hex}"
    )
    java = spark._jvm.java
    # System properties are JVM-wide, so set them only while this database boots.
    with _boot_lock:
        unset_keys = [
            key for key in _BOOT_PROPERTIES if java.lang.System.getProperty(key) is None
        ]
        try:
            for key in unset_keys:
                java.lang.System.setProperty(key, _BOOT_PROPERTIES[key])
            java.sql.DriverManager.getConnection(
                f"jdbc:derby:{location};create=true"
            ).close()
        finally:
            for key in unset_keys:
                java.lang.System.clearProperty(key)
    return f"jdbc:derby:{location}"
