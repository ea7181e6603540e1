"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains `documents`, `labels`, `embeddings`, `pages` and `conversations` as Parquet.
"""

import os
from datetime import UTC, datetime
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chat import build_participant_examples
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mixing import MixPlan
from tillhouse.llm.piece_lattice import PieceLattice
from tillhouse.llm.pieces import encode, load_lattice
from tillhouse.llm.quality import evaluate_quality, build_language_profiles
from tillhouse.llm.search import build_index, quantize, search_top_k
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tillhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tillhouse.llm.warc import (
    ORIGINAL_PAGE_FIELD,
    PAGE_FIELD,
    read_archives,
    write_archives,
)
from tillhouse.storage.scratch import materialize, create_scratch_folder

TOXICITY_THRESHOLD = 0.3
PIECE_MODEL = "piece_bpe_32k.model"

# The crawl's URL policy: host, path and verdict.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, sf_dir, "documents"), labels)


def rotating_weights(sources: list[str | None]) -> dict[str | None, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle([1, 2, 3])))


def load_production_lattice(tokenizer_dir: str | None = None) -> PieceLattice:
    """Load the production vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return load_lattice(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every hundredth embedding, return the ten others with the highest inner product."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding")).alias("vector")
    )
    return search_top_k(
        materialize(build_index(vectors)), vectors.filter("vec_id % 100 = 0"), count=10
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    return MixPlan(read_table(spark, sf_dir, "documents"), rotating_weights).summary()


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a masked training example for each participant in each conversation."""
    return build_participant_examples(read_table(spark, sf_dir, "conversations"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the matching sentences."""
    return scan_licenses(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).drop("text")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base counts, its distances from its language profile, and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs, build_language_profiles(docs)).drop("text", "lang")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity_model(spark, sf_dir))
    scored = scored.select("doc_id", is_held_out().alias("held_out"), "score")
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata.

    The archives are freshly written, so a gap in them indicates a storage fault and fails the query.
    """
    pages = read_table(spark, sf_dir, "pages")
    archive_dir = create_scratch_folder(spark)
    write_archives(pages, archive_dir, datetime.now(UTC))
    fields = F.col("fields")
    id_type = pages.schema["page_id"].dataType
    is_response = F.col("record_type") == "response"
    payload_bytes = F.when(is_response, F.length("payload")).otherwise(
        F.expr("bigint(http_fields['content-length'])")
    )
    return read_archives(spark, archive_dir).intact_records.select(
        fields[PAGE_FIELD.lower()].cast(id_type).alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        F.when(is_response, F.sha1("payload"))
        .otherwise(F.col("payload_digest"))
        .alias("payload_digest"),
        "record_type",
        fields[ORIGINAL_PAGE_FIELD.lower()].cast(id_type).alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether the URL policy allows or blocks each page, and the matching rule."""
    rules = spark.createDataFrame(
        pa.table(list(zip(*URL_RULES)), ["host", "path", "verdict"])
    )
    return apply_url_rules(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a sampled segmentation of each document, and whether it decodes to the original text."""
    return encode(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"),
        load_production_lattice(),
    )
