"""Builds packed training sequences from raw documents.

`run(spark, folder)` applies the stages in order to the documents table in
`folder`. Each stage's result is written as Parquet and read again by the next,
so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomcast.llm.language import keep_known_languages
from roomcast.llm.mixing import mix_documents
from roomcast.llm.near_duplicates import keep_one_of_each
from roomcast.llm.packing import pack_documents
from roomcast.session import materialise
from roomcast.sources.tables import table_path

STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("mixing", mix_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
