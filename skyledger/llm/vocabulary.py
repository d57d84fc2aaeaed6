"""Load tokenizer files and count tokens with the corresponding library."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import offsets, segment_sums

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
# Represents the space character in a byte-level vocabulary.
_SPACE_MARKER = "Ġ"
_ENCODE_BATCH_SIZE = 64


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file's contents, serialised with each task, and the library that loads them."""

    library: str
    content: bytes

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        file = Path(path)
        if file.suffix not in _LIBRARIES:
            raise ValueError(
                f"A vocabulary file must end in one of {list(_LIBRARIES)}: {path}"
            )
        return cls(_LIBRARIES[file.suffix], file.read_bytes())

    def version_digest(self) -> str:
        """Hash the file contents and library version, since either can affect token counts."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[list[str]], list[int]]:
        """Return a per-text token counter with special tokens, truncation and padding disabled."""
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [len(processor.encode(text)) for text in texts]

        counter = _JsonTokenCounter(self.content)
        return (
            counter.by_word
            if _can_split_at_spaces(json.loads(self.content))
            else counter.by_text
        )


def _can_split_at_spaces(config: dict) -> bool:
    """Check whether splitting at a space after a visible character leaves tokenization unchanged.

    This holds for byte-level BPE if the text is not normalised and no added token spans a space.
    """
    byte_level = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    return (
        byte_level.items() <= (config.get("pre_tokenizer") or {}).items()
        and config["model"].get("type") == "BPE"
        and _SPACE_MARKER in config["model"]["vocab"]
        and not config.get("normalizer")
        and not any(
            {" ", _SPACE_MARKER} & set(token["content"])
            or token["lstrip"]
            or token["rstrip"]
            for token in config.get("added_tokens", [])
        )
    )


class _JsonTokenCounter:
    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._opening_ids = [
            token_id
            for token, token_id in self._model.get_vocab().items()
            if _SPACE_MARKER in token
        ]

    def by_text(self, texts: list[str]) -> list[int]:
        return [*map(len, self._encodings(texts))]

    def by_word(self, texts: list[str]) -> list[int]:
        """Return the same counts as `by_text`, encoding each distinct word only once.

        Simple words are concatenated and encoded together. Each has exactly one space, which falls
        in its first token and so marks the word boundary.
        """
        words, text_offsets = _split_before_spaces(texts)
        words = words.dictionary_encode()
        unique_words = words.dictionary
        is_simple = np.asarray(
            pc.match_substring_regex(unique_words, r"^ [^ ]*[!-~\x{C0}-\x{7FF}]$")
        )
        simple_words = unique_words.filter(is_simple).to_pylist()
        chunks = [
            "".join(simple_words[i : i + _ENCODE_BATCH_SIZE])
            for i in range(0, len(simple_words), _ENCODE_BATCH_SIZE)
        ]
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in self._encodings(chunks)),
            int,
        )

        token_counts = np.zeros(len(unique_words), np.int64)
        token_counts[is_simple] = np.diff(
            np.flatnonzero(np.isin(ids, self._opening_ids)), append=len(ids)
        )
        token_counts[~is_simple] = self.by_text(
            unique_words.filter(~is_simple).to_pylist()
        )
        return segment_sums(
            token_counts[words.indices.to_numpy()], text_offsets
        ).tolist()

    def _encodings(self, texts: list[str]) -> Iterator:
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            yield from self._model.encode_batch_fast(batch, add_special_tokens=False)


def _split_before_spaces(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces, returning all segments and the index of each text's first one.

    The space must follow visible ASCII or U+00C0 to U+07FF, neither of which includes whitespace.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    byte_offsets = offsets([*map(len, encoded)])
    ends_visible_char = (data >= ord("!")) & (data <= ord("~"))
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & ends_visible_char[:-1]
    is_boundary[byte_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return segments, np.searchsorted(boundaries, byte_offsets)
