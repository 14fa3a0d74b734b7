"""Byte-level BPE with the tiktoken library and a local rank file.

Long texts are encoded in pieces, cut where the split pattern always cuts, so the ids equal those
of the whole text. Ids are decoded to raw bytes: a token may end inside a character.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from .tasks import record, text_function

#: The rule of the rank files for cutting a text into the parts that are encoded separately.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_CHARS = 100_000
#: The library's matcher overflows its stack on very long white space.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{1000,}")
SAFE_CUT = re.compile(r"(?<=[^\W_]) (?=[^\W_])")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _bytes_of_letters() -> dict[str, int]:
    """The letters that stand for bytes in a JSON vocabulary: printable bytes for themselves, the
    others for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@functools.lru_cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """Encoding of a rank file, or of a JSON vocabulary whose ids are in merge order."""
    with open(path, "rb") as file:
        if path.endswith(".json"):
            letters = _bytes_of_letters()
            model = json.load(file)
            special = {t["content"] for t in model["added_tokens"]}
            ranks = {bytes(map(letters.__getitem__, token)): rank
                     for token, rank in model["model"]["vocab"].items() if token not in special}
        else:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """Consecutive pieces of ``text`` that encode as they would within it.

    No part of the split pattern holds a space after another kind of character, so a space between
    letters or digits is a safe place to cut.
    """
    start = 0
    while len(text) - start > piece_chars and (cut := SAFE_CUT.search(text, start + piece_chars)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of ``text``; strings that look like special tokens are ordinary text."""
    ids: list[int] = []
    for piece in safe_pieces(text) if len(text) > PIECE_CHARS else (text,):
        start = 0
        for space in LONG_SPACE.finditer(piece) if len(piece) >= 1000 else ():
            # The last character of white space before other text belongs to what follows.
            end = space.end() - (space.end() < len(piece))
            ids += encoding.encode_ordinary(piece[start:space.start()])
            ids += encoding._encode_single_piece(piece[space.start():end])
            start = end
        ids += encoding.encode_ordinary(piece[start:])
    return ids


def encode_column(text: Column, ranks_path: str | None = None) -> Column:
    """Token ids of a text column as an array; null and empty texts have none.

    ``ranks_path`` must exist on every executor; the default is the multilingual vocabulary.
    """
    def start():
        encoding = load_encoding(ranks_path or tokenizer_file(MULTILINGUAL_RANKS))
        return lambda texts: [encode(encoding, text) for text in texts]
    return text_function(start, ArrayType(IntegerType()))(text)


def decode_column(ids: Column, ranks_path: str | None = None) -> Column:
    """The bytes that an array of token ids stands for; a null array stands for none."""
    @F.arrow_udf(BinaryType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks_path or tokenizer_file(MULTILINGUAL_RANKS))
        for batch in batches:
            yield pa.array([encoding.decode_bytes(x.values.to_numpy().tolist()) if x.is_valid
                            else b"" for x in batch], type=pa.binary())
    return decode(ids)


def round_trip_digests(text: Column, ranks_path: str | None = None) -> Column:
    """``(n_tokens, ids_sha256, decoded_sha256)`` of a text column: digests of its ids as
    little-endian 32-bit numbers and of the bytes they decode to.

    Ids are encoded, decoded and digested where they arise, so only digests leave the task.
    """
    def start():
        encoding = load_encoding(ranks_path or tokenizer_file(MULTILINGUAL_RANKS))

        def digests(text: str) -> tuple[int, str, str]:
            ids = encode(encoding, text)
            return (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                    hashlib.sha256(encoding.decode_bytes(ids)).hexdigest())
        return lambda texts: [digests(text) for text in texts]

    kinds = record(n_tokens="long", ids_sha256="string", decoded_sha256="string")
    return text_function(start, kinds)(text)
