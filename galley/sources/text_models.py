"""Text models for `query_model`. A model takes a list of prompts and returns one response for each, in order."""

import json
import os
import random
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http import HTTPStatus

from pyspark import cloudpickle

# These classes run on executors. Pickle them by value so that the library need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RETRY_STATUSES = (408, 429, 500, 502, 503, 504)
# Error codes indicating that the service rejected a specific prompt rather than the request itself.
_PROMPT_REFUSALS = ("context_length_exceeded", "content_filter")


@dataclass(frozen=True)
class Refusal:
    """Returned in place of a response when the model permanently rejects a prompt."""

    reason: str


@dataclass(frozen=True)
class ChatEndpoint:
    """A client for a language model served through the common chat completions HTTP API.

    The API key is read on the executors, from the environment variable named by `key_variable`, so it never appears
    in a query plan or log. Each task makes up to `parallel_calls` concurrent requests.
    """

    url: str
    model: str
    key_variable: str = "GALLEY_MODEL_KEY"
    parallel_calls: int = 4
    attempts: int = 5
    first_wait_seconds: float = 1.0
    timeout_seconds: float = 120.0

    def __call__(self, prompts: Sequence[str]) -> list[str | Refusal | None]:
        with ThreadPoolExecutor(self.parallel_calls) as pool:
            return list(pool.map(self.ask, prompts))

    def ask(self, prompt: str) -> str | Refusal | None:
        """Return the response to one prompt, retrying transient errors with exponential backoff.

        A permanently rejected prompt returns a `Refusal`, so that one review cannot block a stream. Any
        other failure is raised, and the review is retried when the job resumes.
        """
        for attempt in range(1, self.attempts + 1):
            try:
                return self._post(prompt)
            except urllib.error.HTTPError as error:
                if reason := _get_refusal_reason(error):
                    return Refusal(reason)
                if attempt == self.attempts or error.code not in _RETRY_STATUSES:
                    raise
                retry_after = error.headers.get("Retry-After", "")
            except OSError:
                if attempt == self.attempts:
                    raise
                retry_after = ""
            # Add jitter so that tasks do not all retry at the same time.
            backoff = (
                self.first_wait_seconds * 2 ** (attempt - 1) * random.uniform(1, 2)
            )
            time.sleep(backoff + (int(retry_after) if retry_after.isdigit() else 0))

    def _post(self, prompt: str) -> str | None:
        body = {
            "model": self.model,
            "temperature": 0,
            "messages": [{"role": "user", "content": prompt}],
        }
        headers = {"Content-Type": "application/json"}
        if api_key := os.environ.get(self.key_variable):
            headers["Authorization"] = f"Bearer {api_key}"
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]


@dataclass(frozen=True)
class DryRunModel:
    """A stub model that returns each prompt's character count, excluding the instruction, to estimate job cost."""

    instruction: str

    def __call__(self, prompts: Sequence[str]) -> list[str]:
        return [
            json.dumps({"chars": len(prompt) - len(self.instruction)})
            for prompt in prompts
        ]


def _get_refusal_reason(error: urllib.error.HTTPError) -> str | None:
    if error.code == HTTPStatus.BAD_REQUEST:
        body = error.read()
        return next((code for code in _PROMPT_REFUSALS if code.encode() in body), None)
    return (
        "request_too_large"
        if error.code == HTTPStatus.REQUEST_ENTITY_TOO_LARGE
        else None
    )
