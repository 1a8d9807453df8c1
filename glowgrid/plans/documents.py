"""Search documents and text corpora: keyed document index, search, highlighting, word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowgrid.functions.text import highlight, tokens
from glowgrid.operators.census import latest_per_key
from glowgrid.session import use_utc
from glowgrid.sources.tables import table

DEFAULT_MATCH = "red sea night"


def latest_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per id the version with the latest ``indexed_at`` (a re-indexed id replaces its document)."""
    use_utc(spark)
    return latest_per_key(table(spark, base_dir, "movie_docs"), ["id"], ["indexed_at"])


def document_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed document table with each document as a JSON object (null fields left out)."""
    df = latest_documents(spark, base_dir)
    doc = F.to_json(F.struct("id", "name", "score", "actor_list", "indexed_at"))
    return df.select("id", "name", "score", "actor_list", "indexed_at", doc.alias("doc"))


def _match_terms(match: str) -> list[str]:
    return [t for t in match.lower().split() if t]


def most_common_actor(docs: DataFrame):
    """The actor name stored most often across documents' actor lists (ties: smallest name)."""
    names = docs.select(F.explode("actor_list").alias("a")).select(F.col("a.name").alias("name")).where("name is not null")
    top = names.groupBy("name").count().orderBy(F.col("count").desc(), F.col("name")).limit(1)
    return top.select("name").scalar()


def search_documents(spark: SparkSession, base_dir: str, match: str = DEFAULT_MATCH, actor=None,
                     order: str = "desc", offset: int = 0, size: int = 20) -> DataFrame:
    """Documents whose title shares a token with ``match`` and that list ``actor``, sorted by score and paged."""
    docs = latest_documents(spark, base_dir)
    actor_col = most_common_actor(docs) if actor is None else F.lit(actor)
    terms = F.array(*[F.lit(t) for t in _match_terms(match)])
    hit = F.arrays_overlap(tokens(F.col("name")), terms) & F.coalesce(F.array_contains(F.transform("actor_list", lambda a: a["name"]), actor_col), F.lit(False))
    score = F.col("score").desc_nulls_last() if order == "desc" else F.col("score").asc_nulls_last()
    found = docs.where(hit)
    page = _offset_page(found, [score, F.col("id").asc()], offset, size)
    return page.select(F.col("position").cast("int").alias("rank"), "id", "name", "score")


def _offset_page(df: DataFrame, order, offset: int, size: int) -> DataFrame:
    from pyspark.sql import Window
    rows = df.orderBy(*order).offset(offset).limit(size)
    return rows.withColumn("position", F.row_number().over(Window.orderBy(*order)) + F.lit(offset))


def highlight_titles(spark: SparkSession, base_dir: str, match: str = DEFAULT_MATCH) -> DataFrame:
    """Titles with every matched token wrapped in ``<em>`` tags."""
    terms = _match_terms(match)
    docs = latest_documents(spark, base_dir)
    hit = F.arrays_overlap(tokens(F.col("name")), F.array(*[F.lit(t) for t in terms]))
    return docs.where(hit).select("id", highlight(F.col("name"), terms).alias("highlighted"))


def word_count(spark: SparkSession, base_dir: str, table_name: str = "documents", column: str = "text") -> DataFrame:
    """Occurrences of every word, words split on the single space character."""
    words = table(spark, base_dir, table_name).select(F.explode(F.split(F.col(column), " ", -1)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
