"""Chat model interface and implementations. Each call handles a single prompt."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from citeloom.models.calls import JsonService, RejectedRequest
from citeloom.models.terms import distinct_terms
from citeloom.models.tokenizers import Tokenizer

MAX_REPLY_TOKENS = 200

_PASSAGE_LABEL = re.compile(r"^\[(\w*-\d+)\] ", re.MULTILINE)
_SENTENCE_BREAK = re.compile(r"[.!?]\s+(?=[A-Z])|\n")


class Reply(NamedTuple):
    """Generated text and its finish reason: "stop" if complete, or "length" at the token limit."""

    content: str
    finish_reason: str | None


class ChatModel(Protocol):
    """Chat model interface. Must be picklable. Each task makes ``concurrency`` concurrent calls."""

    name: str
    concurrency: int

    def reply(self, prompt: str | None, max_tokens: int) -> Reply:
        """Return the reply to a prompt, or raise on failure."""


class EchoModel:
    """Echoes the start of the prompt, for end-to-end runs without a real model."""

    name = "echo"
    concurrency = 1

    def reply(self, prompt: str | None, max_tokens: int) -> Reply:
        """Return the prompt's first ``max_tokens`` words, joined by single spaces."""
        words = (prompt or "").encode().split(None, max_tokens)
        if not words:
            raise RejectedRequest("the prompt has no words")
        content = b" ".join(words[:max_tokens]).decode()
        return Reply(content, "length" if len(words) > max_tokens else "stop")


@dataclass(frozen=True)
class ExtractiveChatModel:
    """Answers without a language model by quoting and citing the most relevant context sentences.

    The prompt must contain the labelled passages, followed by ``question_marker`` and the question.
    """

    tokenizer: Tokenizer
    max_quotes: int = 3
    question_marker: str = "\n\nQuestion: "
    no_answer: str = "The documents found do not answer this question."
    name: str = "quotes"
    concurrency: int = 1

    def reply(self, prompt: str | None, max_tokens: int) -> Reply:
        """Return one cited sentence per line, ranked by matches on long and rare question terms."""
        context, marker, question = (prompt or "").rpartition(self.question_marker)
        if not marker:
            raise RejectedRequest("the prompt has no question")
        lines: list[str] = []
        for quote in self._ranked_quotes(context, distinct_terms(question)):
            if self.tokenizer.count(["\n".join([*lines, quote])])[0] <= max_tokens:
                lines.append(quote)
            if len(lines) == self.max_quotes:
                break
        return Reply("\n".join(lines) or self.no_answer, "stop")

    @staticmethod
    def _ranked_quotes(context: str, question_terms: set[str]) -> list[str]:
        parts = _PASSAGE_LABEL.split(context)
        labels: dict[str, str] = {}
        for label, passage in zip(parts[1::2], parts[2::2]):
            for sentence in _SENTENCE_BREAK.split(passage):
                labels.setdefault(sentence.strip().rstrip("."), label)
        shared_terms = {
            sentence: question_terms & distinct_terms(sentence) for sentence in labels
        }
        sentence_freq = Counter(
            term for terms in shared_terms.values() for term in terms
        )
        weights = {
            term: len(term) * math.log1p(len(shared_terms) / n)
            for term, n in sentence_freq.items()
        }
        matching = [sentence for sentence, terms in shared_terms.items() if terms]
        matching.sort(
            key=lambda sentence: -math.fsum(map(weights.get, shared_terms[sentence]))
        )
        return [f"- {sentence} [{labels[sentence]}]" for sentence in matching]


@dataclass(frozen=True)
class ServedChatModel:
    """A hosted or local model served through the standard chat completions API."""

    endpoint: JsonService
    name: str
    concurrency: int = 4

    def reply(self, prompt: str | None, max_tokens: int) -> Reply:
        """Request a completion for the prompt. Blank prompts are rejected without being sent."""
        if not prompt or prompt.isspace():
            raise RejectedRequest("the prompt has no words")
        messages = [{"role": "user", "content": prompt}]
        request = {"model": self.name, "messages": messages, "max_tokens": max_tokens}
        choice = self.endpoint(request)["choices"][0]
        if not isinstance(choice["message"]["content"], str):
            raise RejectedRequest(
                f"no content, finish reason {choice.get('finish_reason')}"
            )
        return Reply(choice["message"]["content"], choice.get("finish_reason"))
