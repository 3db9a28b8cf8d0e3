"""Clock interface with system and simulated implementations."""

import time
from dataclasses import dataclass
from typing import Protocol


class Clock(Protocol):
    """Interface for reading the current time and sleeping."""

    def now(self) -> float:
        """Return the current time in seconds since the epoch."""

    def sleep(self, seconds: float) -> None:
        """Sleep for the given number of seconds."""


class SystemClock:
    """Clock backed by the system time."""

    def now(self) -> float:
        """Return the current time in seconds since the epoch."""
        return time.time()

    def sleep(self, seconds: float) -> None:
        """Block for the given number of seconds."""
        time.sleep(seconds)


@dataclass
class VirtualClock:
    """Simulated clock for replays that advances without blocking. Each task has its own copy."""

    seconds: float = 0.0

    def now(self) -> float:
        """Return the start time plus the total time slept."""
        return self.seconds

    def sleep(self, seconds: float) -> None:
        """Advance the clock by the given number of seconds."""
        self.seconds += seconds
