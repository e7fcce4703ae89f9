"""Batch inference with frozen text encoders.

An encoder is any picklable object with a ``width``, a ``fingerprint`` that changes with its weights, and a
``load`` method. ``load`` runs once per Python worker and returns a function that maps each text to an embedding.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tabulon.functions.columns import column
from tabulon.functions.vectors import as_matrix

MAX_WORD_VECTORS = 500_000
# Token that represents out-of-vocabulary words in a word vector table.
UNKNOWN_WORD = "[UNK]"

EncodeFn = Callable[[Sequence[str]], np.ndarray]

_WORD = re.compile(r"\w+")


class TextEncoder(Protocol):
    """The encoder interface required by ``embed_text``."""

    width: int
    fingerprint: str

    def load(self) -> EncodeFn: ...


def embed_text(
    text: str | Column, encoder: TextEncoder, batch_size: int = 256
) -> Column:
    """Compute one pooled embedding per text, treating null as an empty string."""
    embed_udf = predict_batch_udf(
        encoder.load, return_type=ArrayType(FloatType()), batch_size=batch_size
    )
    return embed_udf(F.coalesce(column(text), F.lit("")))


@dataclass(frozen=True)
class OnnxEncoder:
    """A pretrained transformer in ONNX format with its ``tokenizer.json``, at paths that all machines can read.

    The model's first output must hold one state per token. A text longer than ``window`` tokens is read in
    several windows, and its vector is the mean over all its tokens.
    """

    model_path: str
    tokenizer_path: str
    width: int
    window: int = 512
    windows_per_run: int = 32

    @property
    def fingerprint(self) -> str:
        digest = hashlib.sha256(f"{self.window}".encode())
        for path in (self.model_path, self.tokenizer_path):
            with open(path, "rb") as file:
                digest.update(hashlib.file_digest(file, "sha256").digest())
        return digest.hexdigest()

    def load(self) -> EncodeFn:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(self.model_path, options)
        tokenizer = Tokenizer.from_file(self.tokenizer_path)
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.window)

        def encode(texts: Sequence[str]) -> np.ndarray:
            encodings = enumerate(tokenizer.encode(text) for text in texts)
            windows = [
                (row, chunk.ids)
                for row, enc in encodings
                for chunk in (enc, *enc.overflowing)
                if chunk.ids
            ]
            windows.sort(key=lambda window: len(window[1]))
            sums = np.zeros((len(texts), self.width))
            counts = np.zeros((len(texts), 1))
            for start in range(0, len(windows), self.windows_per_run):
                row_indices, token_ids = map(
                    list, zip(*windows[start : start + self.windows_per_run])
                )
                mask = np.arange(len(token_ids[-1])) < np.array(
                    [[len(window_ids)] for window_ids in token_ids]
                )
                ids = np.zeros(mask.shape, np.int64)
                ids[mask] = np.concatenate(token_ids)
                inputs = {
                    "input_ids": ids,
                    "attention_mask": mask.astype(np.int64),
                    "token_type_ids": 0 * ids,
                }
                hidden_states = session.run(
                    None,
                    {spec.name: inputs[spec.name] for spec in session.get_inputs()},
                )[0]
                np.add.at(
                    sums, row_indices, (hidden_states * mask[..., None]).sum(axis=1)
                )
                np.add.at(counts, row_indices, mask.sum(axis=1, keepdims=True))
            return (sums / np.maximum(counts, 1)).astype(np.float32)

        return encode


@dataclass(frozen=True)
class WordVectorEncoder:
    """Encodes text by mean-pooling pretrained word vectors, such as GloVe or word2vec.

    Out-of-vocabulary words use the ``UNKNOWN_WORD`` vector, or are skipped if the table has no such entry.
    """

    words: list[str]
    vectors: np.ndarray

    @classmethod
    def from_table(cls, df: DataFrame) -> WordVectorEncoder:
        """Build an encoder from lowercase ``word`` and ``vector`` columns. The table must fit in executor memory."""
        arrow_table = df.select("word", "vector").limit(MAX_WORD_VECTORS + 1).toArrow()
        if len(arrow_table) > MAX_WORD_VECTORS:
            raise ValueError(f"more than {MAX_WORD_VECTORS} word vectors")
        arrow_table = arrow_table.sort_by("word")
        return cls(
            arrow_table["word"].to_pylist(),
            as_matrix(arrow_table["vector"]).astype(np.float32),
        )

    @property
    def width(self) -> int:
        return self.vectors.shape[1]

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256(
            repr(self.words).encode() + self.vectors.tobytes()
        ).hexdigest()

    def load(self) -> EncodeFn:
        vocab = {word: idx for idx, word in enumerate(self.words)}
        unk_idx = vocab.get(UNKNOWN_WORD)

        def mean_pool(text: str) -> np.ndarray:
            indices = [
                idx
                for word in _WORD.findall(text.lower())
                if (idx := vocab.get(word, unk_idx)) is not None
            ]
            return self.vectors[indices].sum(axis=0) / max(len(indices), 1)

        return lambda texts: np.stack([mean_pool(text) for text in texts])
