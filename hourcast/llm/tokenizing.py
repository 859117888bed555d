"""Load tokenizer files and cache the token ids of distinct text pieces on each worker."""

import json
import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hourcast.llm.batches import to_list_array, flatten

TEXT_BYTES_PER_BATCH = 4 << 20

Encoder = Callable[[list[str]], pa.ListArray]

_ID_LIST_TYPE = pa.list_(pa.int32())
_MAX_CACHE_BYTES = 48 << 20
_PIECES_PER_CALL = 20_000

# Trailing punctuation is split off so that each word needs only one cache entry.
_PUNCTUATION = '!"#$%&)*,.:;?'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Normalizers and word patterns that are known never to look across a word boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_tokenizer_json(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON from a local path or any URI that Spark supports."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def library_encoder(definition: str) -> "PieceCache":
    """Build a ``tokenizers`` encoder that applies no special tokens, padding or truncation."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)

    return PieceCache(encode, cut=supports_word_splitting(json.loads(definition)))


def supports_word_splitting(config: dict) -> bool:
    """Return whether splitting text at word boundaries is guaranteed to preserve its token ids."""

    def get_steps(section: str, sequence_key: str) -> list[dict]:
        step = config.get(section)
        return step.get(sequence_key, [step]) if step else []

    def crosses_word_boundary(token: dict) -> bool:
        return token["rstrip"] or not set(token["content"]).isdisjoint(
            f" {_PUNCTUATION}"
        )

    first = next(iter(get_steps("pre_tokenizer", "pretokenizers")), {})
    uses_byte_level_regex = first.get("use_regex") and not first["add_prefix_space"]
    uses_word_pattern = (
        first.get("pattern") == _WORD_PATTERN and first["behavior"] == "Removed"
    )
    return bool(
        (uses_byte_level_regex or uses_word_pattern)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and not any(map(crosses_word_boundary, config["added_tokens"]))
    )


class PieceCache:
    """Encode texts in roughly word-sized pieces, using a size-bounded cache of their token ids."""

    def __init__(
        self, encode: Encoder, *, cut: bool, capacity_bytes: int = _MAX_CACHE_BYTES
    ):
        self._encode = encode
        self._cut = cut
        self._capacity = capacity_bytes
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self._cut:
            return self._encode(texts.to_pylist())
        pieces, piece_offsets = _split_after_words(texts)
        dict_encoded = pieces.dictionary_encode()
        ids, offsets = flatten(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_list_array(ids, offsets[piece_offsets])

    def _look_up(self, distinct_pieces: pa.Array) -> pa.ListArray:
        while self._pieces.nbytes + self._ids.nbytes > self._capacity and len(
            self._ids
        ):
            # Frequent pieces tend to be cached early, so evict the newer half.
            half = len(self._ids) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = distinct_pieces.take(misses)
        starts = range(0, len(new_pieces), _PIECES_PER_CALL)
        encoded = [
            self._encode(new_pieces.slice(i, _PIECES_PER_CALL).to_pylist())
            for i in starts
        ]
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)


def _split_after_words(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Split between a visible character and a space, and between a letter and punctuation.

    Returns the pieces and the index of each text's first piece.
    """
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    utf8 = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(utf8) + 1, bool)
    # In UTF-8, non-ASCII whitespace is C2 plus one byte, or E1 to E3 plus two bytes.
    multibyte_space = (utf8[1:-2] == 0xC2) | ((utf8[:-3] >= 0xE1) & (utf8[:-3] <= 0xE3))
    is_boundary[3:-1] = (utf8[3:] == 0x20) & (utf8[2:-1] > 0x20) & ~multibyte_space
    is_boundary[1:-1] |= _IS_PUNCTUATION[utf8[1:]] & _IS_LETTER[utf8[:-1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return pieces, np.searchsorted(boundaries, offsets)
