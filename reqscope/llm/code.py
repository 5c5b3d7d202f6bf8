"""Make this package importable in Spark's Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import reqscope

#: Texts can be long, so fewer rows than Spark's default travel to Python at once.
ROWS_PER_BATCH = 1000

_sent: set[str] = set()


def share_code(spark: SparkSession) -> None:
    """Send the library's modules to the executors, once per application.

    Functions that run in tasks import it there, wherever the driver found it. The
    session's Arrow batches are also kept at ``ROWS_PER_BATCH`` rows or fewer.
    """
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(size)) <= ROWS_PER_BATCH:
        spark.conf.set(size, str(ROWS_PER_BATCH))
    if spark.sparkContext.applicationId in _sent:
        return
    root = os.path.dirname(reqscope.__file__)
    target = os.path.join(tempfile.mkdtemp(prefix="reqscope-code-"), "reqscope.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for folder, _, names in os.walk(root):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    _sent.add(spark.sparkContext.applicationId)
