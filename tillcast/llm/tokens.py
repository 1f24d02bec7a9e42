"""Batch tokenization of Arrow string arrays."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillcast.llm.arrays import concat_ranges

TOKEN_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 500
# A byte-level BPE always starts a new token at a space followed by a visible character.
_WORD_START_PATTERN = r"^ [\pL\pN\pP\pS]"


class BatchEncoder:
    """Encode texts to exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE never merges across a word's leading space, so each distinct word in a batch
    is encoded only once. Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer) if _is_byte_bpe(self._tokenizer) else None
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. ``texts`` must not contain nulls."""
        if self._token_bytes is None:
            yield from map(self._encode_whole, texts)
            return
        words, text_offsets = _split_words(texts)
        words = words.dictionary_encode()
        ids, token_offsets = self._encode_words(words.dictionary)
        token_counts = np.diff(token_offsets)
        word_indices = words.indices.to_numpy()
        for start, end in zip(text_offsets, text_offsets[1:]):
            yield ids[
                concat_ranges(
                    token_offsets[word_indices[start:end]],
                    token_counts[word_indices[start:end]],
                )
            ]

    def _encode_whole(self, text: pa.Scalar) -> np.ndarray:
        [encoded] = self._tokenizer.encode_batch_fast(
            [text.as_py()], add_special_tokens=False
        )
        return np.array(encoded.ids, TOKEN_DTYPE)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches and return the concatenated token ids and per-word offsets."""
        buffer, offsets = _to_buffers(words)
        is_boundary = np.append(
            ~np.asarray(pc.match_substring_regex(words, _WORD_START_PATTERN)), True
        )
        is_boundary[::_WORDS_PER_CALL] = True
        encoded = map(self._encode_whole, _from_buffers(buffer, offsets[is_boundary]))
        ids = np.concatenate([np.zeros(0, TOKEN_DTYPE), *encoded])
        return ids, np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )


def _is_byte_bpe(tokenizer: Tokenizer) -> bool:
    settings = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and settings.get("type") == "ByteLevel"
        and settings["use_regex"]
        and not settings["add_prefix_space"]
        and None not in map(tokenizer.token_to_id, tokenizer.pre_tokenizer.alphabet())
        and not any(
            " " in token.content or token.lstrip or token.rstrip
            for token in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return token byte lengths, indexed by id. Each vocabulary character represents one byte."""
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return byte_lengths


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that is adjacent to a visible ASCII character.

    Returns the words and each text's offset into them.
    """
    buffer, offsets = _to_buffers(texts.cast(pa.large_string()))
    data = np.frombuffer(buffer, np.uint8)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _from_buffers(buffer, word_offsets), np.searchsorted(word_offsets, offsets)


def _to_buffers(texts: pa.LargeStringArray) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets that delimit them."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer or bytes(8), np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    return (data_buffer or pa.py_buffer(b""))[
        offsets[0] : offsets[-1]
    ], offsets - offsets[0]


def _from_buffers(buffer: pa.Buffer, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), buffer
    )
