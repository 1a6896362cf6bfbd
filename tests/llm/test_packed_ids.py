"""Packed files: exact round trips, random access, and positions across files."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, documents
from tests.llm.test_bpe import random_texts
from vintagekit.llm import packed_ids


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003)
    data = packed_ids.pack(ids, bits)
    assert len(data) == -(-1003 * bits // 8)
    assert (packed_ids.unpack(data, bits, 1003) == ids).all()


def test_random_access(tmp_path):
    out = packed_ids.IdFileWriter(f"{tmp_path}/x.ids", 13)
    docs = [np.arange(n, dtype=np.uint32) % 8000 for n in (3, 0, 150_000, 70_000, 1)]
    for i, ids in enumerate(docs):
        out.add(i if i else None, ids)
    assert out.close() == 220_004
    file, everything = packed_ids.IdFile(f"{tmp_path}/x.ids"), np.concatenate(docs)
    for a, b in ((0, 5), (65_530, 65_540), (5, 5), (1, 220_004)):
        assert (file.ids(a, b) == everything[a:b]).all()
    read = list(file.documents())
    assert [r[0] for r in read] == [None, 1, 2, 3, 4]
    assert all((r[2] == d).all() for r, d in zip(read, docs))


def test_documents_in_id_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD_TEXTS + ["<|endoftext|> a <|endoftext|>"] + random_texts(300)
    ids = [(i * 37) % 1009 - 50 for i in range(len(texts))]
    rows = packed_ids.read_packed(packed_ids.write_packed(documents(spark, texts, ids, clashing=True), path, 0)).collect()
    library, start = Tokenizer.from_file(path), 0
    for row, (doc_id, text) in zip(sorted(rows, key=lambda r: r.start), sorted(zip(ids, texts), key=lambda x: x[0])):
        want = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(row) == (doc_id, start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
    assert len(rows) == len(texts)


def test_null_and_repeated_ids_and_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    df = documents(spark, ["b", "a", "c c", "d"], ids=[3, 3, None, 1])
    rows = sorted(packed_ids.read_packed(packed_ids.write_packed(df, path, 0)).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start) for r in rows] == [(None, 0), (1, 3), (3, 5), (3, 7)]
    assert packed_ids.read_packed(packed_ids.write_packed(df.limit(0), path, 0)).count() == 0
