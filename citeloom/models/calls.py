"""Model call utilities: error handling, bounded retries and a JSON-over-HTTP client."""

from __future__ import annotations

import json
import os
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, TypeVar

T = TypeVar("T")

JsonService = Callable[[dict[str, Any]], dict[str, Any]]
"""A JSON request handler: an ``Endpoint`` or any picklable callable with the same signature."""

# Retryable HTTP statuses below 500: timeout, conflict, rate limit.
_RETRYABLE_STATUSES = (408, 409, 429)

# HTTP statuses that would affect every request: invalid token, no permission, unknown model.
_FATAL_STATUSES = (401, 403, 404)


class RejectedRequest(Exception):
    """The model rejected this particular request, so it should not be retried."""


class FatalModelError(Exception):
    """No request can succeed, so the job fails instead of recording an error for every row."""


def format_row_error(error: Exception) -> str:
    """Format a row-level error as a string for storage. Re-raises ``FatalModelError``."""
    if isinstance(error, FatalModelError):
        raise error
    return f"{type(error).__name__}: {error}"


@dataclass(frozen=True)
class RetryPolicy:
    """Bounded retries with exponential backoff, jittered so that tasks don't retry in sync."""

    attempts: int = 3
    first_pause_seconds: float = 1.0

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("attempts must be at least 1")

    def call(self, func: Callable[..., T], *args: Any) -> T:
        """Call ``func`` with retries. Return the first successful result or raise the last error."""
        for attempt in range(self.attempts - 1):
            try:
                return func(*args)
            except (RejectedRequest, FatalModelError):
                raise
            except Exception:
                time.sleep(
                    self.first_pause_seconds * 2**attempt * random.uniform(0.5, 1.0)
                )
        return func(*args)


@dataclass(frozen=True)
class Endpoint:
    """An HTTP endpoint that accepts and returns JSON.

    ``token_variable`` names the executor environment variable that holds the bearer token, so the
    token never appears in a serialized job, a query plan or a log.
    """

    url: str
    token_variable: str | None = None
    timeout_seconds: float = 60.0

    def __call__(self, payload: dict[str, Any]) -> dict[str, Any]:
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), headers
        )
        if self.token_variable:
            if not (token := os.environ.get(self.token_variable)):
                raise FatalModelError(
                    f"the environment variable {self.token_variable} is not set"
                )
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)
        except urllib.error.HTTPError as error:
            if error.code in _FATAL_STATUSES:
                raise FatalModelError(f"HTTP {error.code} {error.reason}") from error
            if error.code < 500 and error.code not in _RETRYABLE_STATUSES:
                raise RejectedRequest(f"HTTP {error.code} {error.reason}") from error
            raise
