"""Prepare a corpus for training: five stages, each working on all that the one before it kept.

Documents in no known language go, one of each group of near duplicates stays, passages that repeat
across documents are kept once, passages of the benchmark are cut out, and the sources are mixed to
target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.llm.components import durable
from streamlearn.llm.decontaminate import remove_phrases
from streamlearn.llm.jaccard_join import join_similar
from streamlearn.llm.language import identify_languages, learn_languages
from streamlearn.llm.mixing import plan_mix, take_mix
from streamlearn.llm.occurrences import small_side
from streamlearn.llm.passages import remove_passages
from streamlearn.session import fresh_dir

#: Weights of the sources in code-point order, repeating, and the size of the mix against its input.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5


def _filled(documents: DataFrame) -> DataFrame:
    """Documents that have text left, with their length brought up to date."""
    kind = documents.schema["n_chars"].dataType
    return documents.where(F.trim("text") != "").withColumn("n_chars", F.length("text").cast(kind))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are rejected as no learned language; a missing language label is filled in."""
    found, name = identify_languages(docs, learn_languages(docs))
    kept = found.where(~F.col(name)["rejected"])
    return kept.withColumn("lang", F.coalesce("lang", F.col(name)["language"])).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 on runs of five words, keep the one with the smallest id."""
    others = durable(join_similar(docs).where("doc_id <> component_id").select("doc_id"))
    return docs.join(small_side(others), "doc_id", "left_anti").select(*docs.columns)


def keep_passages_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 50 words or more that an earlier document has nearly the same."""
    return _filled(remove_passages(docs))


def cut_out_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out what documents share with the benchmark in runs of ten words."""
    return _filled(remove_phrases(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with ``taken``: how many of their words, each use counted."""
    taken, name = take_mix(docs, plan_mix(docs, SOURCE_WEIGHTS, share=MIX_SHARE))
    return taken.withColumn("taken", F.col(name)["taken"]).where("taken > 0").select(*docs.columns, "taken")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", keep_passages_once),
    ("benchmark", cut_out_benchmark),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
