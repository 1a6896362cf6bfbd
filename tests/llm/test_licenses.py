"""Licence phrases against a plain search of every position."""

import random
import re

from tests.llm.rows import ODD_TEXTS, documents
from vintagekit.llm import licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for phrase, label in licenses.PHRASES.items() for n in [len(phrase.split())]
            for i in range(len(words)) if words[i:i + n] == phrase.split()]
    starts = [i for i, _ in hits]
    return len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits}))


def test_phrases_match_a_plain_search(spark):
    rng = random.Random(3)
    bits = ["the", "GNU", "general", "public", "license", "Apache", "apache license", "cc", "by", "cc-by", "mit", "MIT License.", "é", ",", "wort"]
    texts = ODD_TEXTS + [" ".join(rng.choice(bits) for _ in range(rng.randrange(60))) for _ in range(400)]
    rows = {r.id: r for r in licenses.scan_licences(documents(spark, texts, clashing=True)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert 0 <= r.score <= 1


def test_notices_need_their_key_phrase(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "licensed in the Apache License, Version 2.0", "Licensed under the Apache License, Version 3.0",
             "Licensed under CC BY-NC 4.0."]
    found = {r.id: r.labels for r in licenses.scan_licences(documents(spark, texts)).collect()}
    assert found == {0: "apache,apache-2.0", 1: "apache,apache-2.0", 2: "apache", 3: "cc-by,cc-by-nc"}
    assert licenses.scan_licences(documents(spark, texts).limit(0)).count() == 0


def test_full_texts_without_their_titles(spark):
    texts = {
        "mit": """Copyright (c) 2020 A. Holder
            Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
            documentation files (the "Software"), to deal in the Software without restriction, including without limitation
            the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
        "bsd,bsd-3": """# Redistribution and use in source and binary forms, with or without
            # modification, are permitted provided that the following conditions are met:
            # 3. Neither the name of A. Holder nor the names of its contributors may be used to endorse or promote
            # products derived from this software without specific prior written permission.""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
            granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "mpl-2.0": """Covered Software is provided under this License on an "as is" basis, without warranty of any kind, either
            expressed, implied, or statutory, including, without limitation, warranties that it is free of defects""",
        "": "Permission is hereby granted to any person to use this software, provided that the conditions are met.",
    }
    found = {r.id: r for r in licenses.scan_licences(documents(spark, list(texts.values()))).collect()}
    assert [found[i].labels for i in range(len(texts))] == list(texts)
    assert all((found[i].score > 0) == bool(label) and found[i].n_base == 0 for i, label in enumerate(texts))


def test_identifier_lines_and_variants(spark):
    texts = {
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: GPL-2.0-or-later\nimport os": "gpl-2",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
        "SPDX-License-Identifier: CC-BY-NC-SA-4.0": "cc-by,cc-by-nc-sa",
        "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "licensed under cc by-nc-nd": "cc-by,cc-by-nc-nd",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
        "licensed under cc by nc, and licensed under cc by nc sa": "cc-by,cc-by-nc,cc-by-nc-sa",
        "under the Apache License, Version 2.0": "apache,apache-2.0",
        "SPDX-License-Identifier: none": "",
    }
    found = {r.id: r for r in licenses.scan_licences(documents(spark, list(texts))).collect()}
    assert [found[i].labels for i in range(len(texts))] == list(texts.values())
    assert found[0].score == 1.0 and found[9].score == 0.0


def test_a_mention_scores_less_than_a_notice(spark):
    rows = licenses.scan_licences(documents(spark, ["the mit license is short", "Released under the MIT License", "the license"])).collect()
    assert [r.score for r in sorted(rows, key=lambda r: r.id)] == [licenses.MENTION, 1.0, 0.0]
