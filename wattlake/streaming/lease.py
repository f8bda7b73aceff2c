"""One owner at a time for jobs that several processes may try to run.

A lease is a folder on the cluster's shared storage.  Each owner holds a term,
numbered upwards; its file is created in one step, so two processes never get
the same term.  While it lives, the owner writes a new beat every few seconds.
Another process watches the beats: if one comes, it is refused; if none comes for
``silence`` seconds, it takes the next term.  Clocks of different machines are
never compared.

An owner that was only paused finds a later term when it wakes: ``check`` then
raises :class:`LeaseLost`.  Jobs call it right before they publish anything.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wattlake.sources.batches import folder_names, hadoop_path, publish

SILENCE = 30.0


class LeaseLost(RuntimeError):
    """Another process has taken over."""


class LeaseTaken(RuntimeError):
    """Another process is at it."""


def _write(spark: SparkSession, path: str, text: str) -> None:
    target, fs = hadoop_path(spark, path)
    out = fs.create(target, True)
    out.write(bytearray(text.encode()))
    out.close()


def _read(spark: SparkSession, path: str) -> str | None:
    """Content of a small file; None while it is missing."""
    target, fs = hadoop_path(spark, path)
    if not fs.exists(target):
        return None
    file = fs.open(target)
    text = spark._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
    file.close()
    return text


class Lease:
    """A term of ownership; get one with :meth:`take`."""

    def __init__(self, spark: SparkSession, folder: str, term: int, silence: float) -> None:
        self.spark, self.folder, self.term, self.silence = spark, folder, term, silence
        self._stop = threading.Event()
        self._beats = threading.Thread(target=self._beat, daemon=True)

    @classmethod
    def _last_term(cls, spark: SparkSession, folder: str) -> int:
        return max((int(n[5:]) for n in folder_names(spark, folder) if n.startswith("term-")), default=0)

    @classmethod
    def take(cls, spark: SparkSession, folder: str, silence: float = SILENCE) -> Lease | None:
        """The next term, or None if the owner lives or another process was faster."""
        last = cls._last_term(spark, folder)
        if last and f"ended-{last:010d}" not in folder_names(spark, folder):
            heard, until = _read(spark, f"{folder}/beat-{last:010d}"), time.monotonic() + silence
            while time.monotonic() < until:
                time.sleep(silence / 20)
                if _read(spark, f"{folder}/beat-{last:010d}") != heard:
                    return None
        mine, claim = uuid.uuid4().hex, f"{folder}/term-{last + 1:010d}"
        _write(spark, f"{folder}/_claim-{mine}", mine)
        # Some local file systems let the second of two renames win, so look who did.
        if not publish(spark, f"{folder}/_claim-{mine}", claim) or _read(spark, claim) != mine:
            return None
        lease = cls(spark, folder, last + 1, silence)
        lease._beats.start()
        return lease

    def _beat(self) -> None:
        count = 0
        while not self._stop.is_set():
            _write(self.spark, f"{self.folder}/beat-{self.term:010d}", str(count))
            count += 1
            self._stop.wait(self.silence / 5)

    def check(self) -> None:
        """Raise LeaseLost unless this is still the last term."""
        if self._last_term(self.spark, self.folder) != self.term:
            raise LeaseLost(f"{self.folder}: term {self.term} has ended")

    def stop_beating(self) -> None:
        """Fall silent without giving the lease back, as a dying process does."""
        self._stop.set()
        self._beats.join()

    def release(self) -> None:
        """End the term, so that the next owner need not wait."""
        self.stop_beating()
        _write(self.spark, f"{self.folder}/ended-{self.term:010d}", "")


@contextmanager
def sole_owner(spark: SparkSession, folder: str, silence: float = SILENCE) -> Iterator[Lease]:
    """Hold the lease for a block of code; raises LeaseTaken if another process has it."""
    lease = Lease.take(spark, folder, silence)
    if lease is None:
        raise LeaseTaken(f"{folder} is held by another run")
    try:
        yield lease
    finally:
        lease.release()
