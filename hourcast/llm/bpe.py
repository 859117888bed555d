"""Byte-level BPE encoding and decoding, compatible with the tokenizers library.

Merging and decoding are vectorised over whole batches. Normalisation and pre-tokenization are
delegated to the components configured in the tokenizer file, so they use the library's own Unicode
tables. There is no shuffle, and only the tokenizer file is broadcast.
"""

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from hourcast.llm.batches import (
    WorkerCache,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    split_batches,
)
from hourcast.llm.merges import MergeTable
from hourcast.llm.tokenizing import (
    TEXT_BYTES_PER_BATCH,
    PieceCache,
    supports_word_splitting,
    read_tokenizer_json,
)

# Bytes that map to themselves in byte-level vocabularies. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize the full text of each row, returning ``doc_id`` and token ``ids``.

    Special tokens are not inserted, but any that appear literally in the text are encoded. Null and
    empty texts produce no ids. Rows are encoded independently, so duplicates are preserved.
    """

    def encode(codec: Codec, texts: pa.Array) -> dict[str, pa.Array]:
        return {"ids": codec.encode(texts)}

    return _apply_codec(
        docs.select("doc_id", "text"), tokenizer_file, encode, "ids array<int>"
    )


def decode_ids(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the token ``ids`` of each row, returning ``doc_id`` and the ``decoded`` text.

    Special tokens are kept, null and unknown ids are skipped, and a null list decodes to an empty
    string. If the tokenizer has no decoder, tokens are joined with spaces.
    """

    def decode(codec: Codec, ids: pa.Array) -> dict[str, pa.Array]:
        return {"decoded": codec.decode(ids)}

    ids_df = encoded_df.select("doc_id", coalesce("ids", array()).alias("ids"))
    return _apply_codec(ids_df, tokenizer_file, decode, "decoded string")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply :func:`encode_texts` and :func:`decode_ids` in a single pass.

    The result has the columns ``doc_id``, ``ids`` and ``decoded``.
    """

    def encode_and_decode(codec: Codec, texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)}

    output_ddl = "ids array<int>, decoded string"
    return _apply_codec(
        docs.select("doc_id", "text"), tokenizer_file, encode_and_decode, output_ddl
    )


class Codec:
    """BPE encoder and decoder for Arrow arrays, built from a tokenizer's JSON definition."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        alphabet = _byte_alphabet()
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(np.array(merges, np.int32).reshape(-1, 3))
        self._inner, self._final = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
        for char in alphabet:
            self._inner[ord(char)] = vocabulary[char]
            self._final[ord(char)] = vocabulary[char + word_suffix]

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        config_without_vocab = config | {"model": model | {"vocab": {}, "merges": []}}
        tokenizer = Tokenizer.from_str(json.dumps(config_without_vocab))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._find_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._cache = PieceCache(
            self._encode_pieces, cut=supports_word_splitting(config)
        )

        self._to_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        id_to_bytes = {
            token_id: (
                _token_bytes(token, alphabet) if self._to_bytes else token.encode()
            )
            for token_id, token in id_to_token.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_token) + 2)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        # Out-of-vocabulary ids map to the null sentinel at the end of the lookup table.
        unknown_idx = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where(flat_ids < 0, unknown_idx, np.minimum(flat_ids, unknown_idx))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            to_list_array(tokens, offsets), b"" if self._to_bytes else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        words = []
        piece_offsets = [0]
        added_token_ids = {}
        for piece in pieces:
            for part in self._around_added.split(piece):
                if part in self._added:
                    # Use a one-symbol placeholder for the added token; its id is filled in below.
                    added_token_ids[len(words)] = self._added[part]
                    words.append("!")
                else:
                    words += [
                        word for word, _ in self._find_words(self._normalize(part))
                    ]
            piece_offsets.append(len(words))
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner[code_points]
        symbols[offsets[1:] - 1] = self._final[code_points[offsets[1:] - 1]]
        symbols[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        tokens, offsets = self._merges.apply(symbols, offsets)
        return to_list_array(tokens, offsets[piece_offsets])


def _apply_codec(
    df: DataFrame,
    tokenizer_file: str,
    convert: Callable[[Codec, pa.Array], dict[str, pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Replace the column after ``doc_id`` with the columns that ``convert`` derives from it."""
    tokenizer_json = read_tokenizer_json(df.sparkSession, tokenizer_file)
    _check_supported(json.loads(tokenizer_json))
    codec_cache, (_, input_column) = (
        WorkerCache(df.sparkSession, Codec, tokenizer_json),
        df.columns,
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, input_column, TEXT_BYTES_PER_BATCH // 2):
            converted = convert(codec_cache.get(), batch[input_column])
            yield pa.record_batch({"doc_id": batch["doc_id"], **converted})

    return map_batches(
        df,
        process_partition,
        StructType([df.schema[0], *StructType.fromDDL(output_ddl)]),
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    decoder = config["decoder"] or last_step
    if (model["type"], last_step.get("type"), decoder.get("type")) != (
        "BPE",
        *["ByteLevel"] * 2,
    ):
        raise ValueError("Only byte-level BPE tokenizers are supported.")
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    for token in config["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS if token[option]
        ]
    if unsupported:
        raise ValueError(
            f"These tokenizer options are not supported: {', '.join(unsupported)}."
        )


def _byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to the byte it represents."""
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    shifted = {chr(0x100 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | shifted


def _token_bytes(token: str, alphabet: dict[str, int]) -> bytes:
    if all(char in alphabet for char in token):
        return bytes(alphabet[char] for char in token)
    return token.encode()
