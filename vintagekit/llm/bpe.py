"""Byte-pair encoding by backtracking over longest token matches, and decoding by an offset table.

Merging pairs one by one is the definition of byte-pair encoding. The same tokens come out faster
by walking a word from the left: take the longest vocabulary entry that starts here (an
Aho-Corasick automaton finds them all in one pass), keep it if merging could leave it next to the
token before it, else try a shorter one or step back. No position is left twice, so a word takes
time in proportion to its length.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vintagekit.llm.common import Memo, arrow_udf, resident

END = "\ue000"    # stands for the end-of-word suffix, as one character
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NOT_WHITE_EVERYWHERE = re.compile("[\x1c-\x1f]")   # Python's split takes these for white space


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte: itself where it is
    printable, else the next unused one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class WordBpe:
    """Encoder and decoder of a lower-casing word-level vocabulary in the tokenizers JSON format."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        mark = lambda t: t[: -len(suffix)] + END if t.endswith(suffix) and t != suffix else t
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {mark(t): i for t, i in model["vocab"].items() if t not in self.special}
        self.text_of = {i: t for t, i in self.ids.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merge_order = {(mark(a), mark(b)): n for n, (a, b) in enumerate(pairs)}
        self.automaton = ahocorasick.Automaton()
        for token, number in self.ids.items():
            self.automaton.add_word(token, (len(token), number))
        self.automaton.make_automaton()
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words_of = regex.compile(pattern).findall
        library = Tokenizer.from_str(vocabulary_json)
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.specials_of = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.characters = byte_characters()
        self.compatible = Memo(self._stays_apart)
        self.word_ids = Memo(self._encode_word)
        self.piece_ids = Memo(self._encode_piece)
        written = {**{i: t for t, i in model["vocab"].items()}, **{i: t for t, i in self.special.items()}}
        shown = [written.get(i, "").encode() + b" " for i in range(max(written) + 1)]
        self.sizes = np.array([len(t) for t in shown], np.int32)
        self.offsets = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.token_bytes = np.frombuffer(b"".join(shown), np.uint8)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers."""
        pieces = text.split() if not NOT_WHITE_EVERYWHERE.search(text) else re.split(f"[{WHITE}]+", text)
        return b"".join(map(self.piece_ids.__getitem__, pieces))

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of text without white space: special tokens as written, the rest word by word."""
        if piece.isalpha() and max(piece) <= "ÿ":        # letters that lower() and the library treat alike
            return self._encode_word(self._written(piece.lower()))
        if piece.isascii() and not self.specials_of.search(piece):
            return b"".join([self.word_ids[self._written(word)] for word in self.words_of(piece.lower())])
        ids, at = [], 0
        for found in [*self.specials_of.finditer(piece), None]:
            plain = self.normalise(piece[at: found.start() if found else None])
            ids += [self.word_ids[word] for word, _ in self.split(plain)]
            if found:
                ids.append(struct.pack("<i", self.special[found[0]]))
                at = found.end()
        return b"".join(ids)

    def _written(self, word: str) -> str:
        """A word's bytes as the vocabulary writes them."""
        return "".join(map(self.characters.__getitem__, word.encode()))

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word whose bytes are written as the vocabulary writes them."""
        word += END
        tokens = self._longest_matches(word) or self._backtrack(word)
        return struct.pack(f"<{len(tokens)}i", *tokens)

    def _longest_matches(self, word: str) -> list[int]:
        """The longest token at each place, one after the other, if merging would give them too."""
        found = [match for _, match in self.automaton.iter_long(word)]
        tokens = [token for _, token in found]
        whole = sum(length for length, _ in found) == len(word)
        return tokens if whole and all(map(self.compatible.__getitem__, zip(tokens, tokens[1:]))) else []

    def _backtrack(self, word: str) -> list[int]:
        fits: list[list] = [[] for _ in word]
        for last, (length, token) in self.automaton.iter(word):
            fits[last + 1 - length].append((last + 1, token))       # the longest comes last
        path: list[tuple] = []
        at, dead_ends = 0, set()
        while at < len(word):
            while fits[at]:
                end, token = fits[at].pop()
                if end not in dead_ends and (not path or self.compatible[path[-1][1], token]):
                    path.append((at, token))
                    at = end
                    break
            else:
                dead_ends.add(at)
                at = path.pop()[0]
        return [token for _, token in path]

    def _stays_apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging the two tokens' characters ends with just these two tokens."""
        left, right = self.text_of[pair[0]], self.text_of[pair[1]]
        parts = [*left, *right]
        if parts[-1] == END:
            parts[-2:] = ["".join(parts[-2:])]
        while len(parts) > 2:
            order = [self.merge_order.get(p, len(self.merge_order)) for p in zip(parts, parts[1:])]
            first = min(order)
            if first == len(self.merge_order):
                return False
            i = order.index(first)
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
        return parts == [left, right] and (left, right) not in self.merge_order

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a list of ids in UTF-8: the tokens as the vocabulary writes them, joined by spaces."""
        begins, sizes = self.offsets[ids], self.sizes[ids]
        ends = np.cumsum(sizes)
        steps = np.ones(ends[-1] if len(ids) else 0, np.int32)      # from each byte to the next in the table
        if len(ids):
            steps[0] = begins[0]
            steps[ends[:-1]] += begins[1:] - begins[:-1] - sizes[:-1]
        return self.token_bytes[np.cumsum(steps, dtype=np.int32)].tobytes()[:-1]


def encode_column(text: Column, vocabulary_json: str) -> Column:
    """Token ids of each text as ``array<int>``; NULL and empty texts give an empty array."""
    @arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        encode = resident(WordBpe, vocabulary_json).encode
        found = [encode(t) for t in texts.to_pylist()]
        bounds = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
    return run(F.coalesce(text.cast("string"), F.lit("")))


def decode_column(ids: Column, vocabulary_json: str) -> Column:
    """The text that each ``array<int>`` of token ids stands for; NULL gives an empty text."""
    @arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        decode, values = resident(WordBpe, vocabulary_json).decode, lists.flatten().to_numpy()
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return pa.array([decode(values[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary()).cast(pa.string())
    return run(F.coalesce(ids, F.array().cast("array<int>")))


def digest_column(text: Column, vocabulary_json: str) -> Column:
    """``(n_tokens, ids_sha256, decoded_sha256)`` of each text's ids, written as decimals with spaces
    between, and of the text they decode to. Ids and texts stay in the Python worker, one document
    at a time, which takes far less memory than columns of both."""
    @arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def run(texts: pa.Array) -> pa.Array:
        coder, decimal, rows = resident(WordBpe, vocabulary_json), Memo(str), []
        for text in texts:
            ids = np.frombuffer(coder.encode(text.as_py()), "<i4")
            written = " ".join(map(decimal.__getitem__, ids.tolist())).encode()
            rows.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()))
        kinds, names = (pa.int64(), pa.string(), pa.string()), ["n_tokens", "ids_sha256", "decoded_sha256"]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)
    return run(F.coalesce(text.cast("string"), F.lit("")))
