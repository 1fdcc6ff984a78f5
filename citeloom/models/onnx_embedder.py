"""A sentence embedding model that runs on the executors, with no external service.

Requires the optional packages ``onnxruntime`` and ``tokenizers``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from citeloom.functions.arrow import iter_slices
from citeloom.functions.text import WHITE_SPACE
from citeloom.functions.vectors import normalize_rows


@lru_cache(maxsize=1)
def _load_model(folder: str, window_tokens: int):
    """Load the model once per Python process. It uses one thread, as Spark runs a task per core."""
    import onnxruntime
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "tokenizer.json"))
    tokenizer.no_padding()
    tokenizer.enable_truncation(window_tokens)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return tokenizer, onnxruntime.InferenceSession(
        os.path.join(folder, "model.onnx"), options
    )


@dataclass(frozen=True)
class OnnxEmbedder:
    """Embeds a text by mean-pooling its token vectors and normalizing to unit length.

    ``folder`` must contain ``model.onnx`` and ``tokenizer.json`` on every executor, for example via
    ``--archives``. Texts longer than ``window_tokens`` are split into windows, not truncated.
    """

    folder: str
    name: str
    dimension: int
    window_tokens: int = 512
    batch_size: int = 32

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        """Return a unit vector for each text, or a zero vector if it is blank."""
        tokenizer, _ = _load_model(self.folder, self.window_tokens)
        encodings = {
            row: tokenizer.encode(t)
            for row, t in enumerate(texts)
            if t.strip(WHITE_SPACE)
        }
        windows = [
            (row, window.ids)
            for row, encoding in encodings.items()
            for window in (encoding, *encoding.overflowing)
        ]
        sums = np.zeros((len(texts), self.dimension))
        for batch_slice in iter_slices(len(windows), self.batch_size):
            rows, token_ids = zip(*windows[batch_slice])
            np.add.at(sums, list(rows), self._summed_token_vectors(token_ids))
        return normalize_rows(sums)

    def _summed_token_vectors(self, windows: Sequence[Sequence[int]]) -> np.ndarray:
        _, session = _load_model(self.folder, self.window_tokens)
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(lengths.max()) < lengths[:, None]
        padded = np.zeros(mask.shape, np.int64)
        padded[mask] = np.concatenate(windows)
        available_inputs = {
            "input_ids": padded,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(padded),
        }
        inputs = {
            spec.name: available_inputs[spec.name] for spec in session.get_inputs()
        }
        return (session.run(None, inputs)[0] * mask[..., None]).sum(axis=1)
