"""The commit log: sequentially numbered JSON files, the latest of which describes the current warehouse state."""

import json
from bisect import bisect_left
from typing import Any

from aneroid.sources.filesystem import Folder

Entries = dict[str, Any]


class ConcurrentChange(RuntimeError):
    """Raised when another job concurrently modified the same table. Nothing was committed; rerun the job."""


def last_commit(folder: Folder) -> tuple[int, Entries]:
    """Return the latest version and its entries, or (0, {}). Versions are contiguous, so bisection avoids a listing."""

    def is_missing(version: int) -> bool:
        return not folder.holds(_file_name(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
    return latest_version, (
        json.loads(folder.read_text(_file_name(latest_version)))
        if latest_version
        else {}
    )


def commit(folder: Folder, before: Entries, after: Entries) -> None:
    """Commit the entries changed from `before` to `after`. Raise `ConcurrentChange` if another job modified any."""
    updates = {key: value for key, value in after.items() if value != before.get(key)}
    while updates:
        version, current = last_commit(folder)
        if conflicting_keys := sorted(
            key for key in updates if current.get(key) != before.get(key)
        ):
            raise ConcurrentChange(
                f"changed by another job: {', '.join(conflicting_keys)}"
            )
        if folder.publish_text(_file_name(version + 1), json.dumps(current | updates)):
            return
        if not folder.holds(_file_name(version + 1)):
            raise OSError(f"cannot write a commit in {folder.path}")


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
