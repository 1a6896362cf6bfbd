"""License statements found through a positional index of rare words.

Each template is a run of words: a phrase, a notice, or a passage of a licence's full text. Postings
say at which offset of a template's key phrase each word stands. A text's licence words are looked up
from the rarest on: each place of a word proposes where key phrases would begin, and what two words
propose alike is compared word by word. A text carries a template's label if its key phrase is complete
and enough of its other words stand in place.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.common import arrow_udf, map_in_arrow, resident, utf8

LOOKED_UP = 2            # words that must propose the same place before it is compared
LEAST_COVERED = 0.8      # share of a template's words that must stand in place
MENTION = 0.5            # score of a text that only names a licence

#: Label of each phrase that names a licence wherever it stands.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, wording and mandatory key phrase of licence notices.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-nc-nd", "licensed under cc by nc nd", "cc by nc nd"),
    ("cc-by-nc-sa", "licensed under cc by nc sa", "cc by nc sa"),
    ("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("gpl-2", "licensed under the gnu general public license version 2", "license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "license version 3"),
    ("mit", "released under the mit license", "mit license"),
]

#: The same for passages of full texts and standard headers. Each lies between the places where
#: names, numbers and lists differ from copy to copy, and only in the licence that it labels.
PASSAGES = [
    ("agpl-3", "gnu affero general public license as published by the free software foundation either version 3 of the license", "gnu affero general public license as published"),
    ("agpl-3", "the gnu affero general public license is a free copyleft license for software and other kinds of works", "gnu affero general public license is a free copyleft license"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", "apache org licenses license 2 0"),
    ("apache-2.0", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of", "each contributor hereby grants to you a perpetual worldwide"),
    ("apache-2.0", "you must cause any modified files to carry prominent notices stating that you changed the files", "any modified files to carry prominent notices stating that you changed"),
    ("artistic", "the intent of this document is to state the conditions under which a package may be copied", "conditions under which a package may be copied"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation", "redistributions in binary form must reproduce the above copyright notice this list"),
    ("bsd-3", "contributors may be used to endorse or promote products derived from this software without specific prior written permission", "may be used to endorse or promote products derived from this software"),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", "any person or organization obtaining a copy of the software"),
    ("cc-by", "creative commons attribution 4 0 international", "creative commons attribution 4 0"),
    ("cc-by", "creative commons attribution 3 0", "creative commons attribution 3 0"),
    ("cc-by-nc", "creative commons attribution noncommercial", "creative commons attribution noncommercial"),
    ("cc-by-nc", "creative commons attribution non commercial", "creative commons attribution non commercial"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives", "creative commons attribution noncommercial noderivatives"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivs", "creative commons attribution noncommercial noderivs"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike", "creative commons attribution noncommercial sharealike"),
    ("cc-by-sa", "creative commons attribution sharealike", "creative commons attribution sharealike"),
    ("cc-by-sa", "creative commons attribution share alike", "creative commons attribution share alike"),
    ("cc0", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders all of affirmer s copyright and related rights", "unconditionally waives abandons and surrenders"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license", "eclipse public license"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license", "gnu free documentation license"),
    ("gpl-1", "a work based on the program means either the program or any work containing the program or a portion of it", "either the program or any work containing the program"),
    ("gpl-2", "gnu general public license as published by the free software foundation either version 2 of the license", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-2", "gnu general public license version 2 as published by the free software foundation", "general public license version 2"),
    ("gpl-2", "the program below refers to any such program or work and a work based on the program means either the program or any derivative work under copyright law", "either the program or any derivative work under copyright law"),
    ("gpl-3", "gnu general public license as published by the free software foundation either version 3 of the license", "gnu general public license as published by the free software foundation either version 3"),
    ("gpl-3", "the gnu general public license is a free copyleft license for software and other kinds of works", "gnu general public license is a free copyleft license"),
    ("gpl-3", "you have permission to link or combine any covered work with a work licensed under version 3 of the gnu affero general public license into a single combined work", "licensed under version 3 of the gnu affero general public license"),
    ("isc", "distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", "provided that the above copyright notice and this permission notice appear in all copies"),
    ("lgpl-2", "the library below refers to any such software library or work which has been distributed under these terms", "the library below refers to any such software library"),
    ("lgpl-2", "lesser general public license as published by the free software foundation either version 2 1 of the license", "lesser general public license as published by the free software foundation either version 2"),
    ("lgpl-3", "lesser general public license as published by the free software foundation either version 3 of the license", "lesser general public license as published by the free software foundation either version 3"),
    ("lgpl-3", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license", "lesser general public license incorporates the terms and conditions of version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", "to deal in the software without restriction"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1", "mozilla public license version 1 1"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("mpl-2.0", "covered software is provided under this license on an as is basis without warranty of any kind either expressed implied or statutory", "covered software is provided under this license on an as is basis"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely", "including commercial applications and to alter it and redistribute it freely"),
]

#: Label of each identifier in the line that source files name their licence by.
IDENTIFIERS = {
    "agpl 3 0": "agpl-3", "apache 2 0": "apache-2.0", "apache 2 0 or mit": "mit", "artistic 2 0": "artistic", "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd-3", "bsl 1 0": "bsl-1.0", "cc by 3 0": "cc-by", "cc by 4 0": "cc-by", "cc by nc 4 0": "cc-by-nc",
    "cc by nc nd 4 0": "cc-by-nc-nd", "cc by nc sa 4 0": "cc-by-nc-sa", "cc by nd 4 0": "cc-by-nd", "cc by sa 3 0": "cc-by-sa",
    "cc by sa 4 0": "cc-by-sa", "cc0 1 0": "cc0", "epl 1 0": "epl", "epl 2 0": "epl", "gfdl 1 3": "gfdl", "gpl 1 0": "gpl-1",
    "gpl 2 0": "gpl-2", "gpl 3 0": "gpl-3", "isc": "isc", "lgpl 2 0": "lgpl-2", "lgpl 2 1": "lgpl-2", "lgpl 3 0": "lgpl-3", "mit": "mit",
    "mit or apache 2 0": "apache-2.0", "mpl 1 1": "mpl-1.1", "mpl 2 0": "mpl-2.0", "unlicense": "unlicense", "zlib": "zlib",
}
IDENTIFIER_LINES = [(label, f"spdx license identifier {name}", f"spdx license identifier {name}") for name, label in IDENTIFIERS.items()]

#: Bytes of words (digits, letters, all beyond ASCII) as they are with A-Z as a-z; others as spaces.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    key: tuple[bytes, ...]
    base: bool

    @property
    def key_at(self) -> int:
        n = len(self.key)
        return next(i for i in range(len(self.words)) if self.words[i: i + n] == self.key)


def templates(phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str, str]] = NOTICES + PASSAGES + IDENTIFIER_LINES) -> list[Template]:
    split = lambda text: tuple(text.encode().split())
    return ([Template(label, split(p), split(p), True) for p, label in phrases.items()]
            + [Template(label, split(w), split(key), False) for label, w, key in notices])


class LicenceIndex:
    """Looks up texts' rarest licence words in the postings of the templates' key phrases."""

    def __init__(self, known: tuple[Template, ...], holders: tuple[tuple[bytes, int], ...]):
        texts_with = dict(holders)
        rarest_first = sorted({w for t in known for w in t.key}, key=lambda w: (texts_with.get(w, 0), w))
        self.place_in_order = {w: i for i, w in enumerate(rarest_first)}
        self.known = [(t, t.key_at, frozenset(t.key)) for t in known]
        self.postings: dict[bytes, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for n, t in enumerate(known):
            for offset, word in enumerate(t.key):
                self.postings[word][n].append(offset)

    def key_places(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """``(template, start of its key phrase)`` wherever a key phrase is complete."""
        present = self.place_in_order.keys() & set(words)
        open_templates = {n for n, (_, _, key) in enumerate(self.known) if key <= present}
        if not open_templates:
            return
        wanted, at = frozenset().union(*(self.known[n][2] for n in open_templates)), defaultdict(list)
        for i, word in enumerate(words):
            if word in wanted:
                at[word].append(i)
        proposed: dict[int, set[int]] = {}
        looked_up = Counter()
        for word in sorted(wanted, key=self.place_in_order.__getitem__):
            for n in open_templates & self.postings[word].keys():
                starts = {i - offset for i in at[word] for offset in self.postings[word][n]}
                proposed[n] = proposed[n] & starts if n in proposed else starts
                looked_up[n] += 1
                if looked_up[n] == min(LOOKED_UP, len(self.known[n][2])) or not proposed[n]:
                    open_templates.discard(n)
            if not open_templates:
                break
        for n, starts in proposed.items():
            key = list(self.known[n][0].key)
            yield from ((n, i) for i in starts if i >= 0 and words[i: i + len(key)] == key)

    def describe(self, text: bytes) -> dict:
        words = text.translate(WORD_BYTES).split()
        base, statements = [], []
        for n, key_start in self.key_places(words):
            template, key_at, _ = self.known[n]
            start = key_start - key_at
            if template.base:
                base.append((start, template.label))
                continue
            there = words[max(0, start): start + len(template.words)]
            share = sum(a == b for a, b in zip(there, template.words[max(0, -start):])) / len(template.words)
            if share >= LEAST_COVERED:
                statements.append((start, -start - len(template.words), template.label, share))
        labels, score = {label for _, label in base}, MENTION if base else 0.0
        reach, around = 0, ""
        for _, minus_end, label, share in sorted(statements):
            if -minus_end > reach:
                reach, around = -minus_end, label
            elif around.startswith(label):       # part of a longer notice that names the variant
                continue
            labels.add(label)
            score = max(score, share)
        starts = [start for start, _ in base]
        return {"n_words": len(words), "n_base": len(base), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                "base_labels": ",".join(sorted({label for _, label in base})), "labels": ",".join(sorted(labels)), "score": score}


def texts_holding(texts: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How many of the ``texts`` hold each word of the vocabulary."""
    def count(batches):
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(vocabulary.intersection(text.as_py().translate(WORD_BYTES).split()))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "texts"])

    counts = map_in_arrow(texts, count, "word binary, texts long").groupBy("word").agg(F.sum("texts"))
    return {bytes(word): n for word, n in counts.collect()}             # bounded by the vocabulary


def scan_licences(docs: DataFrame, known: list[Template] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licence labels of every text: ``(id, n_words, n_base, first_word, last_word, base_labels,
    labels, score)``.

    ``n_base`` counts the places of the base phrases, ``first_word`` and ``last_word`` are the
    smallest and largest start among them, NULL without any. Labels are distinct, sorted and
    comma-joined; a notice within a longer one that names a variant of its licence gives none.
    ``score`` is the largest share of a notice's or passage's words that stand in place, ``MENTION``
    for texts that only name a licence, and 0 for others. NULL texts count as empty; ids may be NULL
    or repeat.

    Texts are read twice: first to count in how many each licence word stands, then to look them up.
    """
    known = tuple(templates() if known is None else known)
    text = utf8(F.col(text_col))
    holders = tuple(sorted(texts_holding(docs.select(text), frozenset(w for t in known for w in t.key)).items()))
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    result = pa.struct(list(zip(["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"], kinds)))

    @arrow_udf("struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,labels:string,score:double>")
    def look_up(texts: pa.Array) -> pa.Array:
        index = resident(LicenceIndex, known, holders)
        return pa.array([index.describe(t.as_py()) for t in texts], result)

    return docs.select(F.col(id_col).alias("id"), look_up(text).alias("found")).select("id", "found.*")
