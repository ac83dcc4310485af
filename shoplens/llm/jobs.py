"""Jobs ``job(spark, folder) -> DataFrame`` that apply the operators to the tables of a folder.

They read ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic) and ``pages`` (page_id, url, html), always whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, fingerprints, hmm, html_text, language_id, mixing, near_dedup, quality_classifier, quality_rules, resampling, search, token_files, url_filter
from shoplens.session import table_path, work_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2  # stands after each document in the token files

URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _remainder(divisor: int) -> Column:
    """A stable fold number of each document."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def default_tokens(spark: SparkSession) -> list[bytes]:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return bpe.load_ranks(spark, f"file://{os.path.join(os.environ['TOKENIZER_DIR'], RANK_FILE)}")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    tokens = default_tokens(spark)
    encoded = bpe.decode(bpe.encode(_table(spark, folder, "documents"), tokens), tokens)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule that fits best, and whether the page may be used."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document; documents labelled good are the trusted set."""
    documents = _table(spark, folder, "documents")
    trusted = quality_rules.trusted_texts(documents, _table(spark, folder, "labels").where("quality = 1"))
    judged = quality_rules.judge(documents, quality_rules.fit(documents, trusted))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "score")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four documents in five."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(_remainder(5) != 0)
    score = quality_classifier.score_of(documents, quality_classifier.fit(documents, labels))
    good = (F.col("score") >= quality_classifier.THRESHOLD).cast("int")
    return documents.select("doc_id", (_remainder(5) == 0).alias("held_out"), score.alias("score")).withColumn("predicted", good)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two documents in three."""
    documents = _table(spark, folder, "documents")
    model = language_id.fit(documents.where(_remainder(3) != 1))
    predicted = language_id.predict(documents, model)
    return predicted.select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = html_text.extract(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def score_document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a language model learned from nine documents in ten."""
    documents = _table(spark, folder, "documents")
    training = documents.where(_remainder(10) != 0)
    vocabulary = hmm.count_words(training)
    scored = hmm.score(documents, vocabulary, hmm.train(training, vocabulary))
    return scored.select("doc_id", (_remainder(10) == 0).alias("held_out"), *scored.columns[1:])


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 80 % or more; the first of each is kept."""
    return near_dedup.find_groups(_table(spark, folder, "documents"), size=4)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, whose second half comes from the next document's start."""
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = fingerprints.followers()
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    near = fingerprints.resemblance
    sketched = (
        fingerprints.in_blocks(documents)
        .withColumns({"n_chars": F.length("text").cast("long"), "next_text": F.coalesce(F.lead("text").over(order), F.lit(""))})
        .withColumn("edited", edited)
        .withColumns({"own": fingerprints.sketch(F.col("text")), "changed": fingerprints.sketch(F.col("edited"))})
        .withColumn("next", F.lead("own").over(order))
    )
    return sketched.where("borrowed = 0").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("own")).alias("fingerprint"),
        fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        near(F.col("own"), F.col("changed")).alias("near_edited"),
        near(F.col("own"), F.col("next")).alias("near_next"),
        fingerprints.containment(F.col("own"), F.col("changed")).alias("contained_in_edited"),
    )


def mix_languages(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that small languages get more of the tokens."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "tokens", "shares", "rate", "copies")


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents most like each benchmark item by their words, to find leaked items."""
    return search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def draw_benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Draw one document in twenty, those that resemble the benchmark texts with better chances."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as compressed files, read them back and check every document's ids."""
    definition = token_files.load_tokenizer(spark, f"file://{os.path.join(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE)}")
    path = work_path(spark, "token-files")
    token_files.write(_table(spark, folder, "documents"), path, definition, END_ID)
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
