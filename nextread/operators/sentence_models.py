"""Encoders that run a pretrained sentence model on the executors, loading it once per task.

Text longer than the model's context window is not truncated: each window is encoded separately and
the embeddings are averaged, weighted by token count. The model dependencies are optional, and there
is no fallback to another encoder if they are missing.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from nextread.functions.vectors import DEFAULT_WIDTH
from nextread.kernels.matrices import chunk_slices, to_vector_array

# Public multilingual sentence model whose 384-dimensional embedding space the production collections use.
DEFAULT_MODEL = "paraphrase-multilingual-MiniLM-L12-v2"
WINDOWS_PER_CALL = 64

# Maps a list of texts to the source text index, token count and embedding of each window.
WindowEncoder = Callable[[list[str]], tuple[list[int], list[int], np.ndarray]]


def _infer(
    text: Column, width: int, load_encoder: Callable[[], WindowEncoder]
) -> Column:
    @F.arrow_udf("array<float>")
    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_windows = load_encoder()
        for texts in batches:
            text_idx, token_counts, embeddings = encode_windows(texts.to_pylist())
            if embeddings.shape[1] != width:
                raise ValueError(
                    f"the model gives {embeddings.shape[1]} elements per vector, not {width}"
                )
            vectors = np.zeros((len(texts), width))
            weights = token_counts / np.bincount(text_idx, token_counts)[text_idx]
            np.add.at(vectors, text_idx, embeddings * weights[:, None])
            yield to_vector_array(vectors.astype(np.float32))

    return infer(text)


def load_sentence_transformer(model: str) -> Any:
    """Load a model by name or path."""
    try:
        from sentence_transformers import SentenceTransformer
    except ImportError as error:
        raise ImportError(
            "the sentence model encoder needs sentence-transformers on every executor"
        ) from error
    return SentenceTransformer(model)


@dataclass(frozen=True)
class SentenceModelEncoder:
    """A model of the ``sentence-transformers`` package."""

    model: str = DEFAULT_MODEL
    width: int = DEFAULT_WIDTH
    load: Callable[[str], Any] = field(default=load_sentence_transformer, repr=False)

    def encode(self, text: Column) -> Column:
        return _infer(
            text,
            self.width,
            lambda: partial(self._encode_windows, self.load(self.model)),
        )

    @staticmethod
    def _encode_windows(
        model: Any, texts: list[str]
    ) -> tuple[list[int], list[int], np.ndarray]:
        window_size = model.max_seq_length - model.tokenizer.num_special_tokens_to_add()
        offsets = model.tokenizer(
            texts, add_special_tokens=False, return_offsets_mapping=True
        )["offset_mapping"]
        text_idx, token_counts, chunks = [], [], []
        for row_idx, (text, token_offsets) in enumerate(zip(texts, offsets)):
            boundaries = [
                0,
                *(start for start, _ in token_offsets[window_size::window_size]),
                len(text),
            ]
            for window_idx, (start, end) in enumerate(pairwise(boundaries)):
                text_idx.append(row_idx)
                token_counts.append(
                    min(window_size, len(token_offsets) - window_idx * window_size) or 1
                )
                chunks.append(text[start:end])
        return (
            text_idx,
            token_counts,
            np.asarray(
                model.encode(
                    chunks, batch_size=WINDOWS_PER_CALL, show_progress_bar=False
                )
            ),
        )


@dataclass(frozen=True)
class OnnxEncoder:
    """Encoder for an ONNX export of a mean-pooling model. Requires only ``onnxruntime`` and ``tokenizers``.

    ``model`` is a directory on every executor that contains ``model.onnx`` and ``tokenizer.json``.
    """

    model: str
    width: int = DEFAULT_WIDTH
    window: int = 128

    def encode(self, text: Column) -> Column:
        return _infer(text, self.width, self._load)

    def _load(self) -> WindowEncoder:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.model}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            f"{self.model}/model.onnx", options, ["CPUExecutionProvider"]
        )
        return partial(self._encode_windows, tokenizer, session)

    def _encode_windows(
        self, tokenizer: Any, session: Any, texts: list[str]
    ) -> tuple[list, list, np.ndarray]:
        windows = []
        for row_idx, encoding in enumerate(
            tokenizer.encode_batch(texts, add_special_tokens=False)
        ):
            # truncate() moves excess tokens into overflow windows, so none are dropped.
            encoding.truncate(
                self.window - tokenizer.num_special_tokens_to_add(is_pair=False)
            )
            first_window = tokenizer.post_process(encoding)
            windows += [
                (row_idx, chunk.ids)
                for chunk in (first_window, *first_window.overflowing)
            ]
        text_idx, token_ids = map(
            list, zip(*sorted(windows, key=lambda window: len(window[1])))
        )
        pooled = [
            _mean_pool_tokens(session, token_ids[chunk])
            for chunk in chunk_slices(len(token_ids), WINDOWS_PER_CALL)
        ]
        return text_idx, [len(window) for window in token_ids], np.vstack(pooled)


def _mean_pool_tokens(session: Any, windows: list[list[int]]) -> np.ndarray:
    lengths = np.array([len(window) for window in windows])[:, None]
    mask = np.arange(lengths.max()) < lengths
    input_ids = np.zeros(mask.shape, np.int64)
    input_ids[mask] = np.concatenate(windows)
    inputs = {
        "input_ids": input_ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(input_ids),
    }
    hidden_states = session.run(
        None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
    )[0]
    return np.einsum("wtd,wt->wd", hidden_states, mask / lengths)
