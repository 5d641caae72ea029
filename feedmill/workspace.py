"""The workspace directory where jobs store their tables, reports and checkpoints."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from feedmill.session import configure_session, get_checkpoint_dir
from feedmill.storage import Storage

log = logging.getLogger(__name__)


def generate_unique_name() -> str:
    """Generate a unique name that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}_{uuid.uuid4().hex[:6]}"


class Workspace:
    """Root directory for all output written by a set of jobs.

    Jobs that share a root build on each other's results and resume where they stopped. If no root
    is given, a new one is created under the cluster's shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        configure_session(spark)
        root = root or f"{get_checkpoint_dir(spark)}/workspace_{generate_unique_name()}"
        self.spark = spark
        self.storage = Storage(spark, root)
        self.root = self.storage.absolute(root)
        log.info("Workspace: %s", self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_output(self, name: str) -> str:
        """Return a unique directory path for a full-refresh output, preserving earlier outputs."""
        output_dir = self.path(f"{name}/{generate_unique_name()}")
        log.info("Writing %s", output_dir)
        return output_dir

    def finished_outputs(self, name: str) -> list[str]:
        """Return the `new_output` directories that have a `_SUCCESS` marker, oldest first."""
        success_markers = self.storage.find(self.path(name), "*/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in success_markers]
