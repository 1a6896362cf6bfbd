"""Small document tables for the tests. All texts are made up."""

ODD_TEXTS = [None, "", " ", "\n\t", "a", "Zwei Wörter", "é" * 40, "same words here again", "same words here again",
             "one two three four five six seven eight nine ten " * 40, "word " * 3000, "x" * 5000,
             "İstanbul ΣΑΣ <|endoftext|> 日本語 🎉", "tab\tand  spaces \n\n end "]


def documents(spark, texts, ids=None, clashing=False):
    """A table of ``doc_id`` and ``text``; ``clashing`` adds columns named like those used inside."""
    ids = range(len(texts)) if ids is None else ids
    df = spark.createDataFrame([(i, t) for i, t in zip(ids, texts)], "doc_id long, text string")
    if clashing:
        for name in ("id", "fp", "key", "row", "range", "guest", "root", "rate", "hash", "tokens", "p", "_id", "url_", "a", "b"):
            df = df.selectExpr("*", f"'{name}' AS `{name}`")
    return df
