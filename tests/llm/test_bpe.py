"""Ids and texts against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents
from vintagekit.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def random_texts(n):
    rng = random.Random(11)
    kinds = ["aeiou thn's", "ΣσςİıßẞǅÅ", "\x1c\x1f\x85\xa0\u2003\u2028\u3000", "0123٣½", "!?$#'`", "\u0301\u0327\u200d", "日本한\u1100\u1161🎉"]
    return ["".join(rng.choice(rng.choice(kinds)) for _ in range(rng.randrange(40))) for _ in range(n)]


def test_round_trip_matches_the_library(spark, path):
    texts = ODD_TEXTS + ["<|startoftext|>a<|endoftext|> <|endof", "ab" * 3000] + random_texts(2000)
    with open(path, encoding="utf-8") as f:
        vocabulary = f.read()
    both = documents(spark, texts).select("doc_id", bpe.digest_column(F.col("text"), vocabulary).alias("b")).select("doc_id", "b.*")
    ids = documents(spark, texts).select("doc_id", bpe.encode_column(F.col("text"), vocabulary).alias("ids"))
    rows = ids.select("doc_id", "ids", bpe.decode_column(F.col("ids"), vocabulary).alias("text")).collect()
    library = Tokenizer.from_file(path)
    for row in rows:
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want, texts[row.doc_id]
        assert row.text == library.decode(want, skip_special_tokens=False)
    assert len(rows) == len(texts)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, both.collect())) == sorted((r.doc_id, len(r.ids), sha(" ".join(map(str, r.ids))), sha(r.text)) for r in rows)
    assert ids.limit(0).select(bpe.decode_column(F.col("ids"), vocabulary)).count() == 0


def test_every_character_between_two_letters_matches_the_library(path):
    with open(path, encoding="utf-8") as f:
        coder = bpe.WordBpe(f.read())
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}b" for c in characters[i: i + 500]) for i in range(0, len(characters), 500)]
    wrong = [t for t, want in zip(texts, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False))
             if np.frombuffer(coder.encode(t), "<i4").tolist() != want.ids]
    assert not wrong
