"""Model clients for a hosted chat API, a self-hosted model and offline dry runs."""

import hashlib
import json
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import IO

from pyspark import cloudpickle

from opsloom.operators.inference import Prompt

# Pickle the clients by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Backoff delays, in seconds, for retrying a request after a rate limit or server error.
RETRY_PAUSES = (1, 4, 16)

# Drop-in replacement for `urlopen`, e.g. to use a proxy or a client certificate.
Transport = Callable[..., IO[bytes]]


@dataclass(frozen=True)
class HostedClient:
    """Client for a hosted Messages API. The API key is read from the executor's environment and never enters a query plan."""

    url: str
    model: str
    key_variable: str = "OPSLOOM_MODEL_API_KEY"
    transport: Transport | None = None

    def __call__(self, prompt: Prompt, timeout_s: float) -> object:
        payload = {
            "model": self.model,
            "max_tokens": prompt.max_tokens,
            "system": prompt.system_text,
            "messages": [{"role": "user", "content": prompt.user_text}],
        }
        headers = {
            "x-api-key": os.environ[self.key_variable],
            "anthropic-version": "2023-06-01",
        }
        block = _post_json(
            f"{self.url}/v1/messages", payload, headers, timeout_s, self.transport
        )["content"][0]
        return block["text"] if block["type"] == "text" else block


@dataclass(frozen=True)
class LocalClient:
    """Client for a self-hosted model that exposes Ollama's generate API."""

    url: str
    model: str
    transport: Transport | None = None

    def __call__(self, prompt: Prompt, timeout_s: float) -> object:
        payload = {"model": self.model, "prompt": prompt.user_text, "stream": False}
        return _post_json(
            f"{self.url}/api/generate", payload, {}, timeout_s, self.transport
        )["response"]


@dataclass(frozen=True)
class DryRunClient:
    """Stub client that returns the SHA-256 of the user text, for testing a job without a model or its cost.

    Text longer than `max_length` simulates a failure: a timeout if `times_out`, otherwise a non-text response.
    """

    max_length: int = 2000
    times_out: bool = False

    def __call__(self, prompt: Prompt, timeout_s: float) -> object:
        if len(prompt.user_text) <= self.max_length:
            return hashlib.sha256(prompt.user_text.encode()).hexdigest()
        if self.times_out:
            raise TimeoutError(f"no reply within {timeout_s:g} seconds")
        return None


@dataclass(frozen=True)
class UnavailableClient:
    """Client that fails every call with the given reason, without sending a request."""

    reason: str

    def __call__(self, prompt: Prompt, timeout_s: float) -> object:
        raise ConnectionError(self.reason)


def _post_json(
    url: str,
    body: dict,
    headers: Mapping[str, str],
    timeout_s: float,
    transport: Transport | None,
) -> dict:
    request = urllib.request.Request(
        url, json.dumps(body).encode(), {"content-type": "application/json"}
    )
    for name, value in headers.items():
        # A redirect must not leak the API key to another host.
        request.add_unredirected_header(name, value)
    retry_delays = list(RETRY_PAUSES)
    while True:
        try:
            with (transport or urllib.request.urlopen)(
                request, timeout=timeout_s
            ) as response:
                return json.load(response)
        except urllib.error.HTTPError as error:
            if not retry_delays or (error.code != 429 and error.code < 500):
                raise
            time.sleep(retry_delays.pop(0))
