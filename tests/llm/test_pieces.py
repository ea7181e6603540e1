"""Tests that sampled subword segmentations follow the exact distribution, are reproducible, and decode losslessly."""

import os
from collections import Counter
from math import exp

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.comparison import collect_as_map
from tests.llm.texts import make_text
from tillhouse.llm.piece_lattice import PieceLattice
from tillhouse.llm.pieces import decode, encode
from tillhouse.llm.queries import PIECE_MODEL, load_production_lattice

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  a  b ",
    "a▁b",
    "\n\t\r\x00",
    "<s></s><0x41>",
    "ﬁ Ａ é é 🙂 梦𪚥",
    "a" * 3000,
]


@pytest.fixture(scope="module")
def lattice():
    return load_production_lattice()


def test_sampled_segmentations_match_exact_probabilities():
    piece_scores = {
        b" ": -1.0,
        b" a": -1.5,
        b"a": -1.0,
        b"b": -2.0,
        b"ab": -2.5,
        b"ba": -1.5,
        b"aba": -4.0,
    }
    vocabulary = [*piece_scores, *(bytes([byte]) for byte in range(256))]
    lattice = PieceLattice(
        vocabulary,
        dict(enumerate(piece_scores.values())),
        range(len(piece_scores), len(vocabulary)),
    )

    def enumerate_segmentations(text):
        prefixes = filter(text.startswith, piece_scores)
        return [
            (piece, *rest)
            for piece in prefixes
            for rest in enumerate_segmentations(text[len(piece) :])
        ] or [()]

    weights = {
        segmentation: exp(sum(piece_scores[piece] for piece in segmentation))
        for segmentation in enumerate_segmentations(b" abab ab")
    }
    samples = lattice.sample(
        pa.array([b"abab ab"] * 100_000),
        np.random.default_rng(1).integers(2**62, size=100_000),
    )
    counts = Counter(
        tuple(vocabulary[piece_id] for piece_id in ids) for ids in samples.to_pylist()
    )
    expected = {
        segmentation: weight / sum(weights.values())
        for segmentation, weight in weights.items()
    }
    assert {
        segmentation: count / 100_000 for segmentation, count in counts.items()
    } == pytest.approx(expected, abs=0.005)


@settings(deadline=None)
@given(st.lists(st.none() | st.binary() | st.text().map(str.encode)))
def test_arbitrary_bytes_round_trip_independently_of_batching(lattice, texts):
    seeds = np.arange(len(texts)) * 10**15
    ids = lattice.sample(pa.array(texts, pa.binary()), seeds)
    assert lattice.decode(ids).to_pylist() == texts
    assert lattice.sample(pa.array(texts[1:], pa.binary()), seeds[1:]) == ids[1:]


def test_texts_round_trip_with_custom_and_sentencepiece_decoders(spark, lattice):
    texts = [*EDGE_CASE_TEXTS, make_text(1, 250_000)]
    docs = spark.createDataFrame(zip(texts), "text string").selectExpr(
        "bigint(NULL) doc_id", "*", "text row", "0 seed"
    )
    rows = (
        encode(docs, lattice)
        .withColumn("decoded", decode(F.col("piece_ids"), lattice))
        .collect()
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    assert [(row.row, row.decoded, row.lossless) for row in rows] == [
        (text, text, True) for text in texts
    ]
    assert [reference_tokenizer.decode(row.piece_ids) for row in rows[1:]] == texts[1:]
    assert [row.n_pieces for row in rows[:2]] == [None, 0]
    assert rows[-1].n_pieces < 1.1 * len(reference_tokenizer.encode(texts[-1]))


def test_sampling_is_determined_by_doc_id_and_seed(spark, lattice):
    docs = spark.range(20).select(
        F.col("id").alias("doc_id"), F.lit(make_text(2, 100)).alias("text")
    )
    baseline = collect_as_map(encode(docs, lattice), "doc_id", "piece_ids")
    assert len({tuple(ids) for ids in baseline.values()}) == 20
    assert (
        collect_as_map(encode(docs.repartition(3), lattice), "doc_id", "piece_ids")
        == baseline
    )
    assert (
        collect_as_map(encode(docs, lattice, seed=1), "doc_id", "piece_ids")[0]
        != baseline[0]
    )


def test_decode_handles_special_and_invalid_ids(spark, lattice):
    ids_df = spark.createDataFrame(
        [([1, 264, None, -5, 10**6, 3 + 0xC3, 2],)], "ids array<int>"
    )
    assert ids_df.select(decode(F.col("ids"), lattice)).first()[0] == "a�"
