"""Idempotent publishing for `foreachBatch` sinks on plain files.

Each micro-batch writes its outputs under folders named by its batch id (a
replay overwrites the same folders), then records a commit marker that appears whole or not at
all. The marker alone decides: a batch that has one is skipped on replay, and the
newest one names the current state, so a crash at any step loses or repeats nothing.
"""

from __future__ import annotations

import json

from quarry.sources.files import exists, file_names, open_file, publish


class BatchLog:
    """The committed batches below `root`, a shared folder or storage URL."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/batch_id={batch_id}"

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/commits/{batch_id}"

    def committed(self, batch_id: int) -> bool:
        return exists(self._marker(batch_id))

    def current(self) -> int | None:
        """The newest committed batch."""
        return max((int(name) for name in file_names(f"{self.root}/commits") if name.isdigit()), default=None)

    def commit(self, batch_id: int, notes: dict | None = None) -> None:
        """Marks a batch as done. `notes` is kept with the mark, and becomes visible with it."""
        publish(self._marker(batch_id), json.dumps(notes or {}).encode())

    def notes(self, batch_id: int) -> dict:
        with open_file(self._marker(batch_id)) as file:
            return json.loads(file.read())
