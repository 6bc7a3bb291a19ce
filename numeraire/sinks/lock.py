"""A lease-based lock that allows only one run at a time to write to an output location."""

from __future__ import annotations

import logging
import os
import socket
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError

from numeraire.errors import RunInProgressError
from numeraire.locations import Location

LEASE_SECONDS = 300

log = logging.getLogger(__name__)


@contextmanager
def exclusive(folder: Location, lease_seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Acquire and hold the lock in ``folder``, or raise ``RunInProgressError``.

    Each run writes its own lock file before checking for others, so if two runs start concurrently, at
    least one sees the other. This avoids the need for an atomic create, which object stores lack. A
    heartbeat thread renews the lease. A killed run's lock expires after ``lease_seconds``, and is ignored
    immediately by runs on the same host.
    """
    with folder.temporary_child(
        f"{socket.gethostname()}@{os.getpid()}@claim"
    ) as lock_file:
        lock_file.write_text("")
        lock_mtimes = folder.children()
        now = lock_mtimes.pop(lock_file.name)
        for name, renewed_at in lock_mtimes.items():
            if now - renewed_at < lease_seconds and not _owner_is_dead(name):
                raise RunInProgressError(f"Another run holds {folder / name}")

        released = threading.Event()

        def renew_lease() -> None:
            while not released.wait(lease_seconds / 5):
                try:
                    lock_file.write_text("")
                except Py4JError:
                    log.warning(
                        "Could not renew %s; trying again shortly",
                        lock_file,
                        exc_info=True,
                    )

        heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            released.set()
            heartbeat_thread.join()


def _owner_is_dead(lock_file_name: str) -> bool:
    host, _, rest = lock_file_name.partition("@")
    if host != socket.gethostname() or os.name != "posix":
        return False
    try:
        os.getpgid(int(rest.partition("@")[0]))
    except ProcessLookupError:
        return True
    return False
