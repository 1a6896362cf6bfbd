"""The corpus operators applied to a folder of tables. Each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagekit.llm import bpe, chunking, licenses, mixing, packed_ids, ranked_search, secret_scan, simhash, toxicity, url_rules, vector_links, warc

#: Weight of each domain in the training mix: languages, and text of low quality.
MIX = {"en": 0.45, "de": 0.15, "fr": 0.15, "es": 0.10, "low": 0.15}

#: Host, start of the path, and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

TOXIC_FROM = 0.7


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)`` of labelled documents: their language, or ``low`` if of low quality."""
    marks = labels.select(F.col("doc_id").alias("id"), "quality")
    return (docs.select("doc_id", "lang").join(marks, F.col("doc_id") == F.col("id"))
            .select("doc_id", F.when(F.col("quality") == 0, "low").when(F.col("quality") == 1, F.col("lang")).alias("domain")))


def mix_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should appear so that domains reach their weights in ``MIX``."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    mixed = mixing.mix(docs.select("doc_id", "text"), domain_labels(docs, table(spark, tables_dir, "labels")), MIX)
    return mixed.select("row.doc_id", "tokens", "p", "rate", "copies")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.select(F.col("id").alias("doc_id"), simhash.as_hex(F.col("fp")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.sql("SELECT * FROM VALUES " + ", ".join(map(str, URL_RULES)) + " AS rules(host, path, verdict)")
    return url_rules.judge_urls(pages, rules).drop("url")


def edit_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and of the document with its last third replaced by the start of
    the next one, and how alike the fingerprints are: a check of how well they survive edits."""
    def compare(doc_id, text, next_text):
        third = len(text) // 3
        edited = (text[: len(text) - third] + next_text[:third]).encode()
        return (doc_id, len(text), edited, chunking.fingerprint(text.encode()), chunking.fingerprint(edited),
                chunking.fingerprint(next_text.encode()))

    schema = "doc_id long, n_chars long, edited binary, fingerprint string, edited_fingerprint string, next_fingerprint string"
    found = chunking.with_next_text(table(spark, tables_dir, "documents"), compare, schema)
    like = lambda other: chunking.likeness_column(F.col("fingerprint"), F.col(other))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                        like("edited_fingerprint").alias("near_edited"), like("next_fingerprint").alias("near_next"))


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return licenses.scan_licences(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labelled ones."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = lambda: F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, table(spark, tables_dir, "labels").where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_column(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to packed files and read back where each document lies."""
    docs = table(spark, tables_dir, "documents")
    return packed_ids.read_packed(packed_ids.write_packed(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label."""
    return vector_links.link_vectors(table(spark, tables_dir, "embeddings"), cosine=0.93).withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and read every record back."""
    files = warc.write_archives(table(spark, tables_dir, "pages"))
    return warc.read_archives(warc.normalise_archives(files))


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text they decode to."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    return docs.select("doc_id", bpe.digest_column(F.col("text"), vocabulary).alias("found")).select("doc_id", "found.*")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return encode_and_decode(table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, so that leaked items can be found."""
    found = ranked_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), count=10)
    return found.withColumnRenamed("id", "doc_id")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in each document: counts, a digest of those of known forms, and
    the places of all."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        found = secret_scan.scan_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"), f.read())
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
