"""Progress events and listeners for multi-stage runs. An exception in a listener aborts the run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Progress:
    """Event emitted after a ``stage`` commits. ``months`` is set if the stage covered specific months."""

    stage: str
    months: Sequence[str] = ()


class RunInterrupted(Exception):
    """Raised when a run is deliberately interrupted. Rerun it to resume."""


def log_progress(progress: Progress) -> None:
    """Log a progress event."""
    log.info("%s %s", progress.stage, ", ".join(progress.months))


def interrupt_after(stage: str) -> Callable[[Progress], None]:
    """Return a listener that raises :class:`RunInterrupted` as soon as ``stage`` is reported."""

    def on_progress(progress: Progress) -> None:
        if progress.stage == stage:
            raise RunInterrupted(progress)

    return on_progress
