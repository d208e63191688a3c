"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, folder)`` that works on all that its
predecessor kept; ``folder`` holds the tables that a stage may learn from.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm.exact_dedup import exact_duplicates
from aguacero.llm.near_dedup import near_duplicates
from aguacero.llm.packing import pack_documents
from aguacero.llm.quality_model import quality_model, score_quality
from aguacero.llm.store import stored
from aguacero.llm.substring_dedup import remove_repeated_passages
from aguacero.llm.tokens import tokenizer_json
from aguacero.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return score_quality(docs, quality_model(spark, folder)).where("predicted = 1").select(*docs.columns)


def _without(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents but for those that a deduplication does not keep."""
    return docs.join(groups.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return _without(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur earlier; those with nothing left go. ``n_chars`` follows the text."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or text != ''")
    kept = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut
    return kept.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 2,048 token ids."""
    return pack_documents(docs, tokenizer_json("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
