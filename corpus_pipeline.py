"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept.  ``run`` applies all of
them; between stages the documents are written as Parquet in the shared work folder
and read again, so a lost executor never costs more than one stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.packing import Tokenizer, pack_documents
from fareline.llm.quality import judge_quality
from fareline.llm.shingle_join import link_documents
from fareline.llm.source_mixing import sample_mixture
from fareline.llm.surrogates import replace_entities
from fareline.session import run_folder, table_path


def keep_fit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null, empty and very short texts stay; repeated rows fare alike.
    """
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return judge_quality(rows, ("row",)).where("accepted").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Documents are near copies when their sets of five-word runs are at least 80 per
    cent alike.  Null and empty texts are nobody's copies.  Rows without an id stay, and
    so do repeated rows, as they share one id.
    """
    copies = (link_documents(docs, size=5, percent=80)
              .where("component_id <> doc_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data; all rows stay."""
    return replace_entities(docs, key="fareline-corpus", counted=None)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet flatter shares.

    A missing source or language is a value of its own; repeated rows are drawn together.
    """
    return sample_mixture(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in 2,048-token sequences; an empty text is its separator alone."""
    return pack_documents(docs, Tokenizer(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality", keep_fit),
    ("near_copies", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("mixing", balance_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
