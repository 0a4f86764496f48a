"""Clean a corpus and pack it for training, stage by stage.

Each stage takes (spark, docs, tables_dir), where ``docs`` are the documents that the stage
before it kept, and is written before the next one reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgrid.llm import ngram_join, packing, quality, toxicity
from sparkgrid.session import scratch_path
from sparkgrid.sources.tables import read_table

THRESHOLD = 0.3


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with their columns renamed to c0, c1 and so on, and the text once more as ``text``.

    A stage can then add columns of its own, whatever names the documents bring along.
    """
    return docs.toDF(*(f"c{k}" for k in range(len(docs.columns)))).withColumn("text", F.col(f"c{docs.columns.index('text')}"))


def _named(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows with the columns of ``docs`` again."""
    return rows.select(*(f"c{k}" for k in range(len(docs.columns)))).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model doesn't reject."""
    model = toxicity.fit_documents(docs, read_table(spark, tables_dir, "labels"), toxicity.in_training())
    return _named(toxicity.score_texts(_numbered(docs), model).where(F.col("score") < THRESHOLD), docs)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality model takes for good ones."""
    labels = read_table(spark, tables_dir, "labels")
    model = quality.fit_documents(docs, labels, "quality", quality.in_training())
    return _named(quality.score_texts(_numbered(docs), model).where(F.col("score") >= THRESHOLD), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; rows are told apart by their place.

    Near copies share at least 80 % of their runs of five words.  The places are written once,
    since another reading of the documents can number them otherwise.
    """
    path = scratch_path(spark, "places")
    _numbered(docs).drop("text").withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    text = f"c{docs.columns.index('text')}"
    groups = ngram_join.find_components(rows, size=5, percent=80, key="place", text=text)
    first = groups.where("place = component_id").select("place")
    return _named(rows.join(first, "place", "left_semi"), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.piece_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
