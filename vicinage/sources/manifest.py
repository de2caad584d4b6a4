"""The JSON manifest that lists the Parquet directories in a namespace.

Plain Parquet supports neither safe overwrites nor multi-table transactions. Data is therefore always written to new
directories, and a change is committed by publishing the next manifest version. A failed job exposes no partial result.
"""

import copy
import json
import logging
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from vicinage.sources.files import Folder

_log = logging.getLogger(__name__)

_FORMAT_VERSION = 2


class Manifest:
    def __init__(self, folder: Folder):
        self._folder = folder
        versions = sorted(
            name for name in folder.names_in("_manifest") if name.endswith(".json")
        )
        initial_state = {
            "format": _FORMAT_VERSION,
            "version": 0,
            "writes": 0,
            "collections": {},
            "reports": {},
            "progress": {},
        }
        self.state: dict = (
            json.loads(folder.read_text(f"_manifest/{versions[-1]}"))
            if versions
            else initial_state
        )
        if self.state.get("format") != _FORMAT_VERSION:
            raise ValueError(
                f"{folder.path} was saved by another release; back it up with that one, then restore it"
            )
        self.changing = False
        self._numbering = threading.Lock()

    @contextmanager
    def change(self) -> Iterator[None]:
        """Commit all edits to ``state`` atomically when the outermost block exits, or roll them back if it fails.

        Raises ``FileExistsError`` if another writer has committed since this manifest was read.
        """
        if self.changing:
            yield
            return
        previous_state, self.changing = copy.deepcopy(self.state), True
        try:
            yield
            if self.state != previous_state:
                version = self.state["version"] = previous_state["version"] + 1
                self._folder.write_text(
                    f"_manifest/{version:010d}.json", json.dumps(self.state, indent=1)
                )
                _log.info("published version %d of %s", version, self._folder.path)
        except BaseException:
            self.state = previous_state
            raise
        finally:
            self.changing = False

    def next_write(self) -> tuple[int, str]:
        """Allocate the next write sequence number and a directory name that is unique even across failed writes."""
        with self._numbering:
            write_seq = self.state["writes"] = self.state["writes"] + 1
        return write_seq, f"{write_seq:06d}-{uuid.uuid4().hex[:8]}"
