"""Convert raw documents to training token IDs: filter by toxicity and quality, deduplicate, mix, and tokenize.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages except the last return input rows unmodified and preserve the input schema, including
any extra columns. Every stage returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.mixing import MixPlan
from tillhouse.llm.pieces import encode
from tillhouse.llm.quality import evaluate_quality, build_language_profiles
from tillhouse.llm.queries import (
    TOXICITY_THRESHOLD,
    load_production_lattice,
    read_table,
    rotating_weights,
    train_toxicity_model,
)
from tillhouse.llm.rows import pack_columns, unpack_columns
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import score_toxicity
from tillhouse.session import build_session
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import ScratchSpace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`.

    Scores depend only on the text. Null or empty text gets the prior, the fraction of toxic examples.
    """
    scored_df = score_toxicity(
        pack_columns(docs, text=F.col("text")), train_toxicity_model(spark, sf_dir)
    )
    return unpack_columns(scored_df.filter(F.col("score") < TOXICITY_THRESHOLD))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or an outlier for its language.

    Rows without a language use the nearest language profile. Duplicate rows are all kept or all dropped.
    """
    packed_df = pack_columns(docs, text=F.col("text"), lang=F.col("lang"))
    return unpack_columns(
        evaluate_quality(packed_df, build_language_profiles(docs)).filter("kept")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID (nulls first) in each group.

    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, preserving the total word count.

    Null is treated as a separate source. Duplicate rows count once, and documents with no words are excluded.
    """
    return MixPlan(docs, rotating_weights).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with `encode`, seeded by `doc_id`, replacing `text` with `piece_ids`, `n_pieces` and `lossless`."""
    return encode(docs, load_production_lattice())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is materialized to shared storage, so losing an executor only reruns its
    active tasks. Each intermediate result is deleted as soon as the next stage completes.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchSpace(spark)
        with previous_scratch or nullcontext():
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        previous_scratch = scratch
    return docs


def main() -> None:
    """Run the pipeline from the command line or through spark-submit."""
    parser = ArgumentParser(description="Turn raw documents into training ids.")
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args()
    spark = build_session()
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    run_pipeline(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
