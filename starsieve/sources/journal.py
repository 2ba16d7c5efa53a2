"""A versioned log of small JSON state snapshots, each committed atomically."""

import json
import uuid

from starsieve.sources.files import Location


class CommitLog:
    """A store's commit log. Each version, starting at 1, is a full manifest of the store."""

    def __init__(self, folder: Location):
        self.folder = folder

    def last_number(self) -> int:
        """Return the latest version number, or 0 if the log is empty."""
        latest_entry = self.folder.last_match("[0-9]*.json")
        return int(latest_entry.name.removesuffix(".json")) if latest_entry else 0

    def read(self, version: int) -> dict:
        """Read the state at the given version. Version 0 is empty."""
        return json.loads(self._entry(version).read_text()) if version else {}

    def commit(self, version: int, state: dict) -> None:
        """Commit a version. Raise FileExistsError if another writer has already committed it."""
        temp_file = self.folder / f"draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(state))
        temp_file.move_to(self._entry(version))

    def _entry(self, version: int) -> Location:
        return self.folder / f"{version:010d}.json"
