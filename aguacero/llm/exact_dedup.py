"""Exact deduplication of texts through content-defined chunks.

A text, without its white space, is cut after the first sentence end that
follows a minimum length, so the cuts depend on the text alone. Distinct chunks
are gathered once to verify that no two of them share an identifier; after that
a text is its ordered list of chunk identifiers, and only these short lists are
grouped and joined. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aguacero.llm.store import stored
from aguacero.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def chunks(text: Column, shortest: int = 1024, longest: int = 16384) -> Column:
    """Consecutive pieces of a text, each ending at the first sentence end after ``shortest`` characters."""
    pattern = f"(?s).{{{shortest},{longest - 1}}}?[.!?。！？]|.{{1,{longest}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _short_id(chunk: Column) -> Column:
    return F.struct(F.xxhash64(chunk).alias("x"), F.xxhash64(F.lit(1), chunk).alias("y"))


def _long_id(chunk: Column) -> Column:
    return F.sha2(chunk, 256)


def _verified(pieces: DataFrame, identifier) -> bool:
    """Whether different chunks have different identifiers; each distinct chunk is moved once."""
    distinct = pieces.select(identifier(F.col("chunk")).alias("id"), "chunk").distinct()
    return distinct.groupBy("id").count().where("count > 1").isEmpty()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose texts are equal but for ASCII white space.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row. The
    row with the most characters in its original text stays, then the smallest
    id. A null text counts as empty, and empty texts equal each other. Ids are
    expected to be unique: rows that repeat an id stay or go together. A row
    with a null id stays only if its whole group has null ids. Other columns,
    whatever their names, are ignored; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    plain = source.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("length"), squeezed(F.col("text")).alias("text"))
    pieces = plain.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    identifier = _short_id if _verified(pieces, _short_id) else _long_id
    recipes = stored(plain.select("doc_id", "length", F.sha2("text", 256).alias("text_sha256"),
                                  F.transform(chunks(F.col("text")), identifier).alias("recipe")), "recipes")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), (-F.col("length")).alias("rank"), "doc_id"))
    groups = recipes.groupBy("recipe").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), "text_sha256")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of ``documents`` stays for each text, with its copies."""
    return exact_duplicates(read_table(spark, folder, "documents"))
