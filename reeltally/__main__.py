"""Entry point for ``python -m reeltally`` and ``spark-submit``."""

import sys

from pyspark.sql import SparkSession

from reeltally.cli import main

if __name__ == "__main__":
    status = main()
    if session := SparkSession.getActiveSession():
        session.stop()
    sys.exit(status)
