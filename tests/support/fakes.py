"""Fake models and parsers. Calls are logged to a file because they run in separate processes."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

from pyspark import TaskContext

from citeloom.models.calls import RejectedRequest, RetryPolicy
from citeloom.models.chat import EchoModel
from citeloom.models.embedders import HashingEmbedder
from citeloom.parsers.pdf import pdf_text_objects

NO_BACKOFF_RETRIES = RetryPolicy(attempts=3, first_pause_seconds=0)


@dataclass(frozen=True)
class CallLog:
    file: Path

    def add(self, value):
        with open(self.file, "a") as log_file:
            log_file.write(json.dumps(value) + "\n")

    def take(self):
        """Return the logged values in sorted order and clear the log."""
        lines = self.file.read_text().splitlines() if self.file.exists() else []
        self.file.write_text("")
        return sorted(map(json.loads, lines))


@dataclass(frozen=True)
class RecordingEmbedder:
    log: CallLog
    refuses: str | None = None
    is_down: bool = False
    name: str = "logging"
    dimension: int = 256
    batch_size: int = 4

    def embed(self, texts):
        if self.is_down:
            raise ConnectionError("down")
        if self.refuses in texts:
            raise RejectedRequest("refused")
        for text in texts:
            self.log.add(text)
        return HashingEmbedder(self.dimension).embed(texts)


@dataclass(frozen=True)
class RecordingModel:
    log: CallLog
    fails_on: str | None = None
    name: str = "logging"
    concurrency: int = 2

    def reply(self, prompt, max_tokens):
        self.log.add(prompt)
        if self.fails_on and self.fails_on in prompt:
            raise TimeoutError("no reply")
        return EchoModel().reply(prompt, max_tokens)


@dataclass(frozen=True)
class RecordingParser:
    log: CallLog

    def __call__(self, content):
        sections = pdf_text_objects(content)
        self.log.add(sections[0])
        return sections


def _crash_on_first_attempt():
    if TaskContext.get().attemptNumber() == 0:
        os._exit(1)


def dying_parser(content):
    """Parse a PDF, but crash the worker process on the first attempt of every task."""
    _crash_on_first_attempt()
    return pdf_text_objects(content)


class CrashingEmbedder(HashingEmbedder):
    """Embedder that crashes the worker process on the first attempt of every task."""

    def embed(self, texts):
        _crash_on_first_attempt()
        return super().embed(texts)
