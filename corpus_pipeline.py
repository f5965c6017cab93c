"""From a raw crawl to token ids: the stages that prepare documents for training, in order.

Each stage takes (spark, docs, data_dir), where ``docs`` is what the stage before it kept, and
returns a DataFrame. All but the last return the columns of the documents table, so a stage can be
left out or rerun alone. ``run`` writes every stage's rows to the shared folder and reads them
again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, mixing, neardup, quality, toxicity
from tidemark.llm.tables import written


ROWS_SETTING, DEFAULT_ROWS, SMALL_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000"


def _spare_workers(spark: SparkSession) -> None:
    """Hand whole texts to Python in batches of 1,000 rows for the rest of the session.

    Spark's default of 10,000 rows is made for narrow rows; with texts, each batch stands several
    times in the memory of an executor and its workers. A session with a size of its own keeps it.
    """
    if spark.conf.get(ROWS_SETTING) == DEFAULT_ROWS:
        spark.conf.set(ROWS_SETTING, SMALL_ROWS)


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _keep(docs: DataFrame, verdicts: DataFrame, keep: str) -> DataFrame:
    """Rows of ``docs`` whose id has a verdict to keep; rows without an id stay."""
    rejected = verdicts.filter(~F.col(keep) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    _spare_workers(spark)
    scored = toxicity.score_toxicity(docs, _labels(spark, data_dir))
    return _keep(docs, scored.select("doc_id", (~F.col("is_toxic")).alias("clean")), "clean")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score as good; all labels may be learned from here."""
    _spare_workers(spark)
    scored = quality.score_documents(docs, _labels(spark, data_dir), usable=F.lit(True))
    return _keep(docs, scored.select("doc_id", (F.col("predicted") == 1).alias("good")), "good")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    _spare_workers(spark)
    return _keep(docs, neardup.near_duplicate_classes(docs), "kept")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their temperature weights, in shuffled order."""
    mixed = mixing.mix_sources(docs, F.regexp_count("text", F.lit(r"\S+")), max_repeats=1.25)
    # Blocks are large; the hash behind them lets the rows of one be sorted by several tasks.
    return mixed.orderBy("epoch", "block", F.xxhash64("doc_id")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Byte-level token ids of every document, with checksums of the ids and of the way back."""
    _spare_workers(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return bpe.encode_documents(docs, path, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("byte-level tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
