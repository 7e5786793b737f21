"""Clocks that schedule the pollers. Timestamps are microseconds since the Unix epoch."""

import time
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from tickloom.functions.times import MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


def as_moment(instant: datetime) -> int:
    return (instant - _EPOCH) // _MICROSECOND


def micros_to_datetime(micros: int) -> datetime:
    return _EPOCH + micros * _MICROSECOND


class WallClock:
    """A clock backed by the system time. Pollers start immediately."""

    is_real = True

    def now(self) -> int:
        return time.time_ns() // 1000

    def starts(self) -> list[int]:
        return [self.now()]

    def cycle_start(self, cycle_number: int, earliest_micros: int) -> int | None:
        """Return the scheduled start of a cycle (numbered from 1), or None if no cycles remain."""
        return earliest_micros

    def wait_until(self, target_micros: int) -> int:
        """Sleep until at least the target time and return the wake-up time."""
        time.sleep(max(target_micros - self.now(), 0) / MICROS_PER_SECOND)
        return max(self.now(), target_micros)


class ReplayClock:
    """A simulated clock for historical replay. Pollers or cycles start at the given times, and waits return instantly.

    A provider that shares this clock can call ``now`` to get the simulated request time.
    """

    is_real = False

    def __init__(self, start_times: Sequence[datetime]):
        self._moments = list(map(as_moment, start_times))
        self._now = 0

    def now(self) -> int:
        return self._now

    def starts(self) -> list[int]:
        return self._moments

    def cycle_start(self, cycle_number: int, earliest_micros: int) -> int | None:
        return (
            self._moments[cycle_number - 1]
            if cycle_number <= len(self._moments)
            else None
        )

    def wait_until(self, target_micros: int) -> int:
        self._now = target_micros
        return target_micros


Clock = WallClock | ReplayClock
