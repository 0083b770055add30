"""Checkpoint each step's input fingerprint so that reruns skip up-to-date steps."""

import threading
from collections.abc import Callable, Mapping

from isotherm.sources.journal import JsonJournal
from isotherm.sources.warehouse import Warehouse

DEFAULT_RUN = "default"


class ProgressTracker:
    """Track completed steps and their input fingerprints under the label ``run``.

    A step runs if it has no checkpoint or its inputs have changed. The same call can therefore
    resume an interrupted run, pick up new downloads, or be a no-op; a new label forces a full
    rerun. Every step overwrites its own output, so a failure between a step and its checkpoint only
    repeats work. Checkpoints are stored in the warehouse folder, and fingerprints must round-trip
    through JSON.
    """

    _updating = threading.Lock()

    def __init__(self, warehouse: Warehouse, run: str = DEFAULT_RUN):
        self._journal = JsonJournal(warehouse.spark, f"{warehouse.location}/_progress")
        self._run = run

    def finished(self) -> dict[str, object]:
        """Return the input fingerprint of each step that last completed under this run label."""
        with self._updating:
            checkpoints = self._journal.latest()
        return {
            step: fingerprint
            for step, (run, fingerprint) in checkpoints.items()
            if run == self._run
        }

    def record(self, fingerprints: Mapping[str, object]) -> None:
        checkpoints = {
            step: (self._run, fingerprint) for step, fingerprint in fingerprints.items()
        }
        with self._updating:
            self._journal.supersede(self._journal.latest() | checkpoints)

    def when_due(
        self, step: str, fingerprint: object, action: Callable[[], object]
    ) -> None:
        """Call ``action`` and checkpoint ``step``, unless it completed with ``fingerprint``."""
        if self.finished().get(step) != fingerprint:
            action()
            self.record({step: fingerprint})
