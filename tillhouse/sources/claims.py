"""Prevent concurrent runs with a lease that its holder renews periodically and that expires if the holder is killed.

Leases are numbered files in a folder; the highest number is the current lease. A run takes over an expired lease by
creating the next numbered file, which only one contender can do. The expired lease file is left in place.
"""

import logging
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tillhouse.sources import filesystem

LEASE_SECONDS = 300.0
RENEWALS_PER_LEASE = 5
POLL_SECONDS = 1.0

# The lease file stores the lease duration. An empty heartbeat file with this suffix is rewritten on each renewal.
RENEWAL_SUFFIX = "-renewed"

log = logging.getLogger(__name__)


class LeaseConflictError(RuntimeError):
    """Raised when another run holds the lease or may have taken it over."""


class WriteLease:
    """An exclusive write lease, valid for `lease_seconds` after its last renewal. This must far exceed clock skew."""

    def __init__(
        self, spark: SparkSession, folder: str, lease_seconds: float = LEASE_SECONDS
    ):
        """Acquire the lease, or raise `LeaseConflictError`."""
        self.spark = spark
        self.folder = f"{folder}/claims"
        self.lease_seconds = lease_seconds
        self._renewed, latest_number = time.time(), self._latest()
        self.number = latest_number + 1
        try:
            if latest_number and not self._has_expired(
                f"{self.folder}/{latest_number}"
            ):
                raise LeaseConflictError(
                    f"another run holds {self.folder}/{latest_number}"
                )
            filesystem.write_text(spark, self._path, str(lease_seconds))
        except Py4JJavaError as error:
            if self._latest() == latest_number:
                raise
            raise LeaseConflictError(
                f"another run changed {self.folder} at the same moment"
            ) from error

    @property
    def _path(self) -> str:
        return f"{self.folder}/{self.number}"

    def _latest(self) -> int:
        return max(
            map(
                int, filter(str.isdigit, filesystem.list_names(self.spark, self.folder))
            ),
            default=0,
        )

    def _has_expired(self, path: str) -> bool:
        lease_seconds = float(
            filesystem.read_text(self.spark, path) or self.lease_seconds
        )
        heartbeat_path = (
            path + RENEWAL_SUFFIX
            if filesystem.exists(self.spark, path + RENEWAL_SUFFIX)
            else path
        )
        return (
            time.time()
            > filesystem.get_modification_time(self.spark, heartbeat_path)
            + lease_seconds
        )

    def check(self) -> None:
        """Raise `LeaseConflictError` if the lease has expired or another run has taken it over."""
        if (
            time.time() > self._renewed + self.lease_seconds
            or self._latest() != self.number
        ):
            raise LeaseConflictError(f"the claim {self._path} has expired")

    def renew(self) -> None:
        started_at = time.time()
        self.check()
        filesystem.write_text(self.spark, self._path + RENEWAL_SUFFIX, "", again=True)
        self._renewed = started_at

    def release(self) -> None:
        for path in (self._path + RENEWAL_SUFFIX, self._path):
            filesystem.remove_if_owned(self.spark, path)


def _acquire_lease(
    spark: SparkSession, folder: str, wait_seconds: float, lease_seconds: float
) -> WriteLease:
    deadline = time.monotonic() + wait_seconds
    while time.monotonic() < deadline:
        with suppress(LeaseConflictError):
            return WriteLease(spark, folder, lease_seconds)
        time.sleep(POLL_SECONDS)
    return WriteLease(spark, folder, lease_seconds)


@contextmanager
def exclusive_run(
    spark: SparkSession,
    folder: str,
    wait_seconds: float = 0,
    lease_seconds: float = LEASE_SECONDS,
) -> Iterator[WriteLease]:
    """Acquire the lease on `folder`, waiting up to `wait_seconds` if it is held, and keep renewing it until exit."""
    lease = _acquire_lease(spark, folder, wait_seconds, lease_seconds)
    stop_event = threading.Event()

    def keep_alive() -> None:
        while not stop_event.wait(lease_seconds / RENEWALS_PER_LEASE):
            try:
                lease.renew()
            except (LeaseConflictError, Py4JJavaError) as error:
                log.warning("could not renew the claim: %s", error)

    heartbeat_thread = threading.Thread(target=keep_alive, daemon=True)
    heartbeat_thread.start()
    try:
        yield lease
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease.release()
