"""Byte-level BPE encoding and decoding with tiktoken, from a local rank file."""

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.llm.batches import make_elementwise_udf, encode_utf8
from churnlab.llm.spans import expand_struct_once, eval_once

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern the ranks were trained with: contractions, then runs of letters, digits
# or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN never matches or looks ahead across a transition from non-whitespace to whitespace,
# or from a letter or digit to punctuation, so splitting there does not change the tokenization.
SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[,.;:!?，。、]")

# Token IDs are stored in the format data loaders expect: little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


class ByteBpe:
    """A byte-level BPE tokenizer that treats special-token strings as ordinary text.

    The rank file is read on the driver and serialized to the executors with each task.
    It defaults to the multilingual vocabulary in ``$TOKENIZER_DIR``. Long texts are encoded
    in chunks of about ``chunk_chars`` characters, which does not affect the token IDs.
    """

    def __init__(self, rank_file: str | None = None, chunk_chars: int = 2**16):
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        self._rank_lines = path.read_bytes()
        self._chunk_chars = chunk_chars

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each document, returning ``doc_id``, ``n_tokens`` and packed ``token_ids``.

        Null text produces no tokens. Invalid UTF-8 is decoded as the replacement character.
        """
        encoded = make_elementwise_udf(self.encode_text, "binary")(encode_utf8())
        return docs.select("doc_id", eval_once(encoded).alias("token_ids")).select(
            "doc_id", token_count(F.col("token_ids")).alias("n_tokens"), "token_ids"
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, adding ``decoded`` bytes to the :meth:`encode` output."""
        result = make_elementwise_udf(
            self._there_and_back, "token_ids binary, decoded binary"
        )(encode_utf8())
        return docs.select("doc_id", expand_struct_once(result)).select(
            "doc_id",
            token_count(F.col("token_ids")).alias("n_tokens"),
            "token_ids",
            "decoded",
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode packed token IDs to raw bytes, which may not end on a character boundary.

        Returns null if the input is null, malformed or contains out-of-vocabulary IDs.
        """
        return make_elementwise_udf(self.decode_ids, "binary")(token_ids)

    def encode_text(self, text: bytes) -> bytes:
        """Encode a single text as packed token IDs."""
        chunks = split_into_chunks(text.decode(errors="replace"), self._chunk_chars)
        return b"".join(
            np.array(self._ids(chunk), TOKEN_ID_DTYPE).tobytes() for chunk in chunks
        )

    def decode_ids(self, token_ids: bytes | None) -> bytes | None:
        """Decode a single sequence of packed token IDs, returning None if it is null or invalid."""
        if token_ids is None or len(token_ids) % TOKEN_ID_DTYPE.itemsize:
            return None
        try:
            return self._encoding.decode_bytes(
                np.frombuffer(token_ids, TOKEN_ID_DTYPE).tolist()
            )
        except KeyError:
            return None

    def _there_and_back(self, text: bytes) -> tuple[bytes, bytes]:
        token_ids = self.encode_text(text)
        return token_ids, self.decode_ids(token_ids)

    def _ids(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._encoding.encode_ordinary(chunk)
        # Pre-tokenize here: a very long run of one character class overflows tiktoken's regex stack.
        matches = regex.findall(SPLIT_PATTERN, chunk)
        return [
            rank for match in matches for rank in self._unsplit.encode_ordinary(match)
        ]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return self._with_pattern(SPLIT_PATTERN)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._with_pattern(r"(?s).+")

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        fields = self._rank_lines.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


def token_count(token_ids: Column) -> Column:
    """Return the number of token IDs in a packed binary value."""
    return (F.length(token_ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


def split_into_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Split the text at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
