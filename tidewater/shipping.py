"""Ship the package's task-side Python code with the functions themselves.

Functions run by ``mapInPandas`` or stateful streaming operators are
pickled for the executors.  When the package is not installed on the
executors (a plain ``spark-submit`` without ``--py-files``), pickling them
by value lets the tasks run anyway.  Installing the package on the cluster
makes this a no-op in effect.
"""

from __future__ import annotations

import atexit
import importlib
import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_done = False


def ship_package_code() -> None:
    global _done
    if _done:
        return
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(importlib.import_module("tidewater"))
    except (ImportError, AttributeError, ValueError):
        pass
    _done = True


def ship_package(spark: SparkSession) -> None:
    """Let tasks import this package: send it to the executors as a zip file.

    Unlike pickling by value, this keeps what a Python worker has loaded (such
    as a vocabulary) from one task to the next, so that is switched off until
    :func:`ship_package_code` is called again. Sends the file only once.
    """
    global _done
    if _done:
        try:
            from pyspark import cloudpickle
            cloudpickle.unregister_pickle_by_value(importlib.import_module("tidewater"))
        except (ImportError, AttributeError, ValueError):
            pass
        _done = False
    context = spark.sparkContext
    if any(str(path).endswith("tidewater.zip") for path in context.listFiles):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tidewater-package-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    archive = shutil.make_archive(os.path.join(folder, "tidewater"), "zip", os.path.dirname(package), os.path.basename(package))
    context.addPyFile(archive)
