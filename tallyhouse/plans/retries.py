"""Retry logic for pipeline steps. Every step writes atomically, so a retry cannot duplicate rows."""

import logging
from collections.abc import Callable
from typing import TypeVar

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 2

Result = TypeVar("Result")


def with_retry(name: str, step: Callable[[], Result]) -> Result | None:
    """Return the step's result, or None if it fails twice. Errors are logged, not raised, so other steps continue."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            return step()
        except Exception:
            log.exception("%s failed on try %d of %d", name, attempt, MAX_ATTEMPTS)
    return None
