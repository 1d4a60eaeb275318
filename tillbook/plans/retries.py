"""Retry job steps on transient failures and track the status of each step."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import TypeVar

from tillbook.sources.layout import LayoutError

SUCCESS = "SUCCESS"
FAILED = "FAILED"
NOT_RUN = "NOT_RUN"

# A missing path or an invalid table layout cannot be fixed by retrying.
_PERMANENT_ERRORS = (FileNotFoundError, LayoutError)

log = logging.getLogger(__name__)
Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of attempts per step, including the first, and the delay between them."""

    attempts: int = 3
    delay_seconds: float = 5.0


@dataclass
class StepLog:
    """Tracks the status of each executed step and the total number of retries."""

    policy: RetryPolicy
    on_success: Callable[[str], None] | None = None
    statuses: dict[str, str] = field(default_factory=dict)
    retries: int = 0

    def run(self, name: str, step: Callable[[], Result]) -> Result:
        """Run ``step`` with retries and return its result, or raise the last attempt's error."""
        self.statuses[name] = FAILED
        remaining_attempts = self.policy.attempts
        while True:
            remaining_attempts -= 1
            try:
                result = step()
            except Exception as error:
                if remaining_attempts <= 0 or isinstance(error, _PERMANENT_ERRORS):
                    raise
                log.warning("step %s failed and will be tried again: %s", name, error)
                self.retries += 1
                time.sleep(self.policy.delay_seconds)
            else:
                self.statuses[name] = SUCCESS
                if self.on_success:
                    self.on_success(name)
                return result
