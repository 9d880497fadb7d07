"""From raw documents to token ids: filter, deduplicate, decontaminate, tokenize.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")

The folder holds ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamfold.llm.bpe import tokenize_documents
from streamfold.llm.decontamination import drop_contaminated
from streamfold.llm.near_duplicates import drop_near_duplicates
from streamfold.llm.quality import keep_good_quality
from streamfold.llm.toxicity import drop_toxic
from streamfold.operators.components import stored

# Each stage takes (spark, documents, folder) and works on what the one before it kept.
STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of the documents that pass every stage.

    Each stage's result is stored in the shared folder, so a lost executor costs the
    running stage at most.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, sf_dir), f"corpus_{name}")
    return documents
