"""Token ids in binary files of fixed bit width, with random access.

A file holds, in this order: blocks of ``BLOCK_IDS`` ids, each id in the fewest bits that hold any id
of the vocabulary and each block starting at a full byte; the offset of every block; the id and
token count of every document; and a closing JSON line that says where each part lies. Reading any
run of ids touches only the blocks it falls in.
"""

from __future__ import annotations

import json
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vintagekit.llm.bpe import byte_characters
from vintagekit.llm.common import Memo, file_system, id_splits, map_in_arrow, new_folder, one_task_each, range_number, resident, unique_file
from vintagekit.runtime import cut_lineage

BLOCK_IDS = 1 << 16
WORDS_KEPT = 800_000          # distinct words whose ids a worker remembers, about 150 bytes each
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2 ** bits`` in ``bits`` bits each, highest bit first, padded to a full byte."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    every = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(every[:, 32 - bits:]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids that ``pack`` wrote."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f">u{bits // 8}", count).astype("<u4")
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(wide).view(">u4").astype("<u4")


class IdFileWriter:
    """Writes one file; memory holds one block and 16 bytes a document."""

    def __init__(self, path: str, bits: int):
        store, inner = file_system(path)
        self.out, self.bits = store.open_output_stream(inner), bits
        self.waiting, self.held, self.offsets, self.doc_ids, self.counts = [], 0, [0], [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.counts.append(len(ids))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK_IDS * BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                self._write_block(ids[at: at + BLOCK_IDS])
            self.waiting, self.held = [ids[whole:]], len(ids) - whole

    def _write_block(self, ids: np.ndarray) -> None:
        data = pack(ids, self.bits)
        self.out.write(data)
        self.offsets.append(self.offsets[-1] + len(data))

    def close(self) -> int:
        """Finish the file; returns how many ids it holds."""
        if self.held:
            self._write_block(np.concatenate(self.waiting))
        tables = [np.array(self.offsets, "<i8"), np.array([d or 0 for d in self.doc_ids], "<i8"),
                  np.array([d is None for d in self.doc_ids], "u1"), np.array(self.counts, "<i8")]
        for table in tables:
            self.out.write(table.tobytes())
        total = sum(self.counts)
        end = {"bits": self.bits, "ids": total, "tables": self.offsets[-1], "blocks": len(self.offsets), "docs": len(self.counts)}
        self.out.write(json.dumps(end).ljust(255).encode() + b"\n")
        self.out.close()
        return total


class IdFile:
    """Reads a file that ``IdFileWriter`` wrote."""

    def __init__(self, path: str):
        store, inner = file_system(path)
        self.file = store.open_input_file(inner)
        size = self.file.size()
        end = json.loads(self.file.read_at(256, size - 256))
        self.bits, self.total = end["bits"], end["ids"]
        tables = self.file.read_at(size - 256 - end["tables"], end["tables"])
        blocks, docs = end["blocks"], end["docs"]
        self.offsets = np.frombuffer(tables, "<i8", blocks)
        doc_ids = np.frombuffer(tables, "<i8", docs, 8 * blocks)
        unknown = np.frombuffer(tables, "u1", docs, 8 * (blocks + docs))
        self.doc_ids = [None if u else int(d) for d, u in zip(doc_ids, unknown)]
        self.counts = np.frombuffer(tables, "<i8", docs, 8 * (blocks + docs) + docs)
        self.starts = np.r_[0, np.cumsum(self.counts)]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, from the blocks that hold them."""
        if stop <= start:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS
        parts = []
        for block in range(first, last + 1):
            count = min(BLOCK_IDS, self.total - block * BLOCK_IDS)
            at = int(self.offsets[block])
            parts.append(unpack(self.file.read_at(int(self.offsets[block + 1]) - at, at), self.bits, count))
        return np.concatenate(parts)[start - first * BLOCK_IDS: stop - first * BLOCK_IDS]

    def documents(self):
        """``(doc_id, start, ids)`` of every document in order, reading about a block at a time."""
        at = 0
        while at < len(self.counts):
            upto = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + BLOCK_IDS, "right")) - 1)
            ids = self.ids(int(self.starts[at]), int(self.starts[upto]))
            for i in range(at, upto):
                base = self.starts[i] - self.starts[at]
                yield self.doc_ids[i], int(self.starts[i]), ids[base: base + self.counts[i]]
            at = upto


class CachedEncoder:
    """A byte-level tokenizer that encodes each distinct word once.

    Such a tokenizer never joins the characters before a lone space with the space or what follows,
    so a text's ids are those of its words, each with the space before it.
    """

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.size, self.model, characters = tokenizer.get_vocab_size(), tokenizer.model, byte_characters()
        self.letters = {b: characters[b] for b in range(256)}
        self.encode = lambda piece: np.array(tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        self.first = Memo(lambda piece: self._encode_piece(piece, ""), WORDS_KEPT // 4)
        self.later = Memo(lambda piece: self._encode_piece(piece, " "), WORDS_KEPT)
        self.marks = {mark: self.encode(mark) for mark in ".,"}
        self.line_end = self.encode("\n")

    def _encode_piece(self, piece: str, space: str) -> bytes | None:
        """Ids of a piece and the space before it, if any; ``None`` if that may not be a lone one."""
        if piece.isalpha():             # one word for the tokenizer, so its model can have it directly
            tokens = self.model.tokenize("".join(map(self.letters.__getitem__, (space + piece).encode())))
            return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        if space and (not piece or piece[0].isspace() or piece[-1].isspace()):
            return None
        known = self.later if space else self.first
        if piece[-1:] in self.marks and piece[:-1].isalpha():       # letters and marks are never one token
            return known[piece[:-1]] + self.marks[piece[-1]]
        start, *lines = piece.split("\n")
        if lines and all(p and not p[0].isspace() and not p[-1].isspace() for p in (start, *lines)):
            return self.line_end.join([known[start], *map(self.first.__getitem__, lines)])   # a lone line end is a token
        return self.encode(space + piece)

    def ids(self, text: str) -> np.ndarray:
        first, *later = text.split(" ")
        try:
            found = None if not first or first[-1].isspace() else b"".join([self.first[first], *map(self.later.__getitem__, later)])
        except TypeError:                # a piece was None
            found = None
        if found is None:
            first, *later = LONE_SPACE.split(text)
            found = b"".join([self.encode(first), *(self.encode(" " + piece) for piece in later)])
        return np.frombuffer(found, "<u4")


def write_packed(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all texts, each closed by ``end_id``, to files in ascending id order.

    Returns the file list ``(number, path, ids, start)``: ids in the file and in all files before
    it. NULL texts count as empty, rows without an id come first, repeated ids in the order of
    their texts. An empty table gives an empty list. ``folder`` must be new or hold nothing else;
    the default is a new one in the shared checkpoint folder.
    """
    folder = folder or new_folder(docs.sparkSession, "packed-ids")
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    bits = max(1, (max(Tokenizer.from_str(tokenizer_json).get_vocab_size() - 1, end_id)).bit_length())
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    splits = id_splits(rows, "id")
    rows = (rows.withColumn("range", range_number(F.col("id"), splits))
            .repartitionById(len(splits) + 1, F.col("range")).sortWithinPartitions(F.col("id").asc_nulls_first(), "text"))

    def write(batches):
        encoder, out = resident(CachedEncoder, tokenizer_json), None
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    number = TaskContext.get().partitionId()
                    path = unique_file(folder, number, ".ids")
                    out = IdFileWriter(path, bits)
                out.add(doc_id, np.r_[encoder.ids(text), np.uint32(end_id)])
        if out is not None:
            yield pa.RecordBatch.from_pydict({"number": [number], "path": [path], "ids": [out.close()]})

    files = cut_lineage(map_in_arrow(rows.select("id", "text"), write, "number long, path string, ids long"), "packed-id-files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)   # one short row per file
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_packed(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files of a file list.

    ``start`` counts the ids of all documents before it; the checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows = [(d, start + at, len(ids), zlib.crc32(ids.tobytes())) for d, at, ids in IdFile(path).documents()]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return map_in_arrow(one_task_each(files, "number").select("path", "start"), read, "doc_id long, start long, n_tokens long, ids_crc32 long")
