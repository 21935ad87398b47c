"""Prepare a text corpus for training: filter, de-duplicate, decontaminate, pseudonymise, pack.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)`` and works on
all rows the step before it kept; ``run`` stores every result before the next step reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import decontamination, minhash, packing, pseudonyms, toxicity
from linework.session import work_dir
from linework.sources.tables import load_table

#: Data handed to Python at once.  Spark's own limit is a number of rows, however long their texts are.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"


def bound_batches(spark: SparkSession) -> None:
    """Bound the memory of Python tasks for this session, unless it already has a bound of its own."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that score as toxic; nulls and empty texts stay."""
    bound_batches(spark)
    return toxicity.drop_toxic(docs, load_table(spark, tables_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all without words."""
    bound_batches(spark)
    return minhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item; nulls and empty texts stay."""
    bound_batches(spark)
    return decontamination.drop_leaked(docs, load_table(spark, tables_dir, "benchmark"))


def replace_personal_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal values and count ``n_chars`` again, if there is such a column.

    The key comes from the setting ``spark.linework.pseudonymKey``; without it, each run has
    its own.  Nulls and empty texts stay as they are.
    """
    changed = pseudonyms.pseudonymise(docs, pseudonyms.secret_key(spark))
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences; a null or empty text is its end mark alone."""
    bound_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("personal data", replace_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    path, docs = work_dir(spark, "corpus"), load_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
