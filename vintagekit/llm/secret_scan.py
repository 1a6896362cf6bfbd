"""Secrets in text: known forms by pattern, and random strings by how badly a tokenizer packs them.

A tokenizer's vocabulary holds the pieces that words are made of, so it needs few tokens for a word and
many for a random string. Strings of few characters a token are reported, unless they are the digests
and identifiers that text is full of and that give nothing away.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.common import Memo, arrow_udf, resident

KINDS = ("assign", "access", "hex", "random")
#: A value given to something named like a secret; keys of a cloud provider; hexadecimal strings.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_VALUE = 12

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
CHARACTERS_A_TOKEN = 1.8      # random strings reach 1.8 in about 1 of 50 cases, words of most languages exceed it
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}       # of MD5, SHA-1 and the SHA-2 family, in hexadecimal digits
HEX_DIGITS = re.compile(r"[0-9a-f]+|[0-9A-F]+")
UUID = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", re.IGNORECASE)
SEPARATORS = re.compile(r"[+/_=-]+")
SHORT = 6
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def is_known(text: str) -> bool:
    """Whether a string is a digest, a UUID or, like names, paths and dates, a row of words, numbers and
    short pieces."""
    plain = all(p.isalpha() or p.isdigit() or len(p) <= SHORT for p in SEPARATORS.split(text))
    return plain or bool(UUID.fullmatch(text) or len(text) in DIGEST_LENGTHS and HEX_DIGITS.fullmatch(text))


class SecretScanner:
    """Finds ``(kind, start, end)`` spans, with the kind as its number in ``KINDS``."""

    def __init__(self, ranks: bytes):
        words = dict((base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, ranks.splitlines()))
        encoding = tiktoken.Encoding("secrets", pat_str=PIECES, mergeable_ranks=words, special_tokens={})
        dense = lambda text: len(text) < CHARACTERS_A_TOKEN * len(encoding.encode_ordinary(text))
        self.is_random = Memo(lambda text: not is_known(text) and dense(text))

    def __call__(self, text: str) -> list[tuple[int, int, int]]:
        found = [(0, m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
        found += [(1, *m.span()) for m in ACCESS.finditer(text)]
        found += [(2, *m.span()) for m in HEX.finditer(text)]
        return sorted([*found, *self.random_spans(text, found)], key=lambda span: (span[1], span[0]))

    def random_spans(self, text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
        """Random strings that touch no span found before."""
        for m in CANDIDATE.finditer(text):
            if self.is_random[m[0]] and not any(start < m.end() and m.start() < end for _, start, end in found):
                yield 3, *m.span()


def secrets_column(text: Column, ranks: bytes) -> Column:
    """Spans ``array<struct<kind, start, end>>`` of the secrets in each whole text, in order of start, then of
    ``KINDS``. Positions count code points from 0, the end is exclusive. NULL and empty texts have none.

    ``ranks`` is the content of a tokenizer's file in tiktoken's format.
    """
    @arrow_udf("array<struct<kind: int, start: int, end: int>>")
    def run(texts: pa.Array) -> pa.Array:
        scan = resident(SecretScanner, ranks)
        found = [[dict(zip(("kind", "start", "end"), span)) for span in scan(text or "")] for text in texts.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])))
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.transform(run(text.cast("string")), lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def scan_secrets(docs: DataFrame, ranks: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with a last column ``secrets``, as ``secrets_column`` gives it, in place of one of that name."""
    return docs.withColumn("secrets", secrets_column(F.col(text_col), ranks))
