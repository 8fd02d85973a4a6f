"""Training corpus from raw documents: toxic ones out, near copies out, sources mixed, text packed.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes it
as Parquet to the session's shared folder and gives what it reads back to the
next one, so a lost executor never costs more than one stage. Texts stay whole
until they are packed. Rows that repeat are near copies of each other, so one of
them stays; documents that tie otherwise are told apart by id and text. An empty
table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import jobs, near_copies, source_mix
from tarmac.llm.toxicity import toxicity
from tarmac.session import run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned lexicon does not call toxic; those without text stay."""
    lexicon = jobs.toxicity_lexicon(docs, jobs.table(spark, folder, "labels"))
    return docs.filter(toxicity(F.col("text"), lexicon) < jobs.TOXIC)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_of_each(docs, "doc_id", "text")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents, as often as the weighted mix takes them; those without words are never taken."""
    return source_mix.taken_documents(source_mix.mix(docs, "doc_id", "text", "source", jobs.SOURCE_WEIGHTS))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2048, piece by piece."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("source_mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``folder``."""
    docs, place = jobs.table(spark, folder, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
