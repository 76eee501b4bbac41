"""Archiving of previous outputs, so that every run can publish to the same path."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import UTC, datetime

from labledger.storage.folders import HadoopFolder

# Holds the outputs of previous runs. Spark and Hadoop readers skip names starting with "_".
ARCHIVE_FOLDER = "_earlier"


def archive_existing(root: HadoopFolder, names: Iterable[str]) -> None:
    """Move the entries in ``names`` to a timestamped archive folder, skipping missing ones."""
    archive_dir = (
        f"{ARCHIVE_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    for name in filter(root.has, names):
        root.move(name, f"{archive_dir}/{name}")
