"""Prepare a folder's documents for training a language model.

Five stages, each a function ``(spark, docs, folder) -> DataFrame``. The result
of each is written as Parquet to the session's shared folder and read again as
the documents of the next, so a lost executor or a stopped run costs no more than
one stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, mixing, near_dedup, quality_classifier, quality_rules
from shoplens.llm.components import saved
from shoplens.llm.jobs import default_tokens
from shoplens.llm.samples import listed
from shoplens.session import table_path


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "labels"))


def keep_good_scores(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below its threshold."""
    weights = quality_classifier.fit(docs, _labels(spark, folder))
    score = quality_classifier.score_of(docs, weights)
    return docs.where(score >= quality_classifier.THRESHOLD)


def _apart(docs: DataFrame) -> DataFrame:
    """Whole rows in one column beside the few that operators read, so that new columns can't replace any."""
    return docs.select(F.struct("*").alias("document"), "doc_id", "text", "lang")


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are too repetitive or read unlike those labelled good; short ones may stay."""
    trusted = quality_rules.trusted_texts(docs, _labels(spark, folder).where("quality = 1"))
    judged = quality_rules.judge(_apart(docs), quality_rules.fit(docs, trusted), min_words=1)
    return judged.where("kept").select("document.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return listed(docs, near_dedup.find_groups(docs).where("not kept"), how="left_anti").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small languages so that the tokens meet the target weights; none is dropped."""
    mixed = mixing.mix(_apart(docs), least_rate=1.0)
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, default_tokens(spark))


STAGES = [
    ("quality classifier", keep_good_scores),
    ("quality rules", keep_by_rules),
    ("near-duplicate removal", keep_first_copies),
    ("mixing to target weights", mix_languages),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``: their ids and token ids, once per use in training."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
