"""Resumable pipeline of checkpointed stages. Existing output is never deleted."""

import itertools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from patronage.llm.corpus import store
from patronage.sources import storage
from patronage.sources.output import Output

log = logging.getLogger(__name__)


class StagedRun:
    """Sequential stages checkpointed in ``output``, for an input with fingerprint ``basis``.

    Each completed stage writes a marker, ``_finished/<name>.json``, with its input fingerprint,
    output folders and their digest. The stage is skipped as long as all of these still match.
    """

    def __init__(self, output: Output, basis: str) -> None:
        self._output = output
        self._spark = output.spark
        self._basis = basis
        self._folders: dict[str, str] = {}

    def stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the next stage's stored result, calling ``compute`` if it is missing or stale."""
        marker_path = self._output.path(f"_finished/{name}.json")
        marker = storage.read_json(self._spark, marker_path)
        self._folders = marker.get("folders", {})
        if marker != self._note():
            log.info("stage %s", name)
            self._folders = {}
            store(compute(), self.new_folder(name))
            storage.write_json(self._spark, marker_path, marker := self._note())
        self._basis = marker["digest"]
        return self._output.read_table(self._folders[name])

    def new_folder(self, name: str) -> str:
        """Allocate a folder for the current stage, adding a numeric suffix if the name is taken."""
        existing = storage.list_names(self._spark, self._output.folder)
        candidates = itertools.chain(
            [name], (f"{name}-{attempt}" for attempt in itertools.count(2))
        )
        self._folders[name] = next(
            folder for folder in candidates if folder not in existing
        )
        return self._output.path(self._folders[name])

    def _note(self) -> dict:
        digest = storage.digest(
            self._spark, map(self._output.path, self._folders.values())
        )
        return {"basis": self._basis, "folders": self._folders, "digest": digest}


def get_completed_output_path(output: Output, stage: str, name: str) -> str | None:
    """Return the path of folder ``name`` from the stage's last completed attempt, if any."""
    folders = storage.read_json(
        output.spark, output.path(f"_finished/{stage}.json")
    ).get("folders")
    return output.path(folders[name]) if folders else None
