"""A journal of numbered records, stored alongside the data to track completed work across runs."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from isotherm.filesystem import discard, list_names, read_text, write_new_text


@dataclass(frozen=True)
class JsonJournal:
    """A folder of immutable, atomically written JSON files. Supports one writer at a time."""

    spark: SparkSession
    folder: str

    def numbers(self) -> list[int]:
        names = list_names(self.spark, self.folder)
        return sorted(int(name.removesuffix(".json")) for name in names)

    def read(self, record_id: int) -> dict:
        return json.loads(read_text(self.spark, self._path(record_id)))

    def latest(self) -> dict:
        """Return the latest record, or an empty dict if there is none."""
        record_ids = self.numbers()
        return self.read(record_ids[-1]) if record_ids else {}

    def add(self, record: dict, record_id: int | None = None) -> int:
        """Write a record and return its ID, which defaults to the next in sequence (from 1)."""
        record_id = (
            max(self.numbers(), default=0) + 1 if record_id is None else record_id
        )
        write_new_text(self.spark, self._path(record_id), json.dumps(record))
        return record_id

    def supersede(self, record: dict) -> None:
        """Add a record superseding earlier ones; keep the previous one for concurrent readers."""
        self.forget(self.add(record) - 2)

    def forget(self, record_id: int) -> None:
        """Remove a record if this process wrote it."""
        discard(self.spark, self._path(record_id))

    def _path(self, record_id: int) -> str:
        return f"{self.folder}/{record_id:09d}.json"
