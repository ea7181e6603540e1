"""Encode texts as sampled SentencePiece segmentations and decode them losslessly.

Training on sampled segmentations (subword regularisation) makes a model robust to how words are
split. Sampling is seeded by each row's key, so ids are stable across retries, reruns and repartitioning.
"""

from collections.abc import Iterator
from math import log

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import iter_batch_slices
from tillhouse.llm.piece_lattice import BATCH_BYTES, PieceLattice
from tillhouse.llm.rows import unpack_columns

_SPACE_MARKER = "\u2581"


def load_lattice(model_path: str, alpha: float = 0.5) -> PieceLattice:
    """Load a SentencePiece model with byte fallback. The file is only needed on the calling machine.

    Segmentations are sampled in proportion to their probability raised to `alpha`: values near 0 give
    almost uniform sampling, and large values select only the most likely one. A BPE model has merge
    ranks instead of probabilities, so its piece probabilities are derived from rank using Zipf's law.

    Texts are not normalised, since normalisation is lossy. A literal SentencePiece space marker in
    a text is encoded as raw bytes, so it is not decoded as a space.
    """
    model = SentencePieceProcessor(model_file=model_path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(model.is_byte(byte_ids)):
        raise ValueError(
            f"{model_path} has no byte fallback, so it cannot encode every text"
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = model.get_score(piece_ids)
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(piece_ids) + 1)
        harmonic_sum = sum(1 / rank for rank in ranks)
        scores = [-log(rank * harmonic_sum) for rank in ranks]

    surfaces = [b""] * len(model)
    for piece_id in piece_ids:
        surfaces[piece_id] = (
            model.id_to_piece(piece_id).replace(_SPACE_MARKER, " ").encode()
        )
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    return PieceLattice(
        surfaces,
        {piece_id: alpha * score for piece_id, score in zip(piece_ids, scores)},
        byte_ids,
    )


def encode(
    docs: DataFrame,
    lattice: PieceLattice,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each full text with `piece_ids`, `n_pieces` and `lossless` (whether the ids decode back to it).

    Vary `seed`, for example by epoch, to get different segmentations. Rows with the same key (including
    null) and text get the same segmentation. An empty text yields no pieces and a null text yields null.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(),
                BATCH_BYTES // 2,
            ):
                rows, texts, seeds = batch[batch_slice].columns
                ids = lattice.sample(texts, seeds.to_numpy())
                lossless = pc.equal(lattice.decode(ids), texts).fill_null(True)
                yield pa.record_batch(
                    {"row": rows, "piece_ids": ids, "lossless": lossless}
                )

    # The `lossless` placeholder keeps the struct non-empty; the computed column replaces it later.
    passthrough_cols = (
        F.struct("*").withField("lossless", F.lit(True)).dropFields(f"`{text_col}`")
    )
    inputs = docs.select(
        passthrough_cols,
        F.col(text_col).cast("binary"),
        F.xxhash64(F.lit(seed), key_col),
    )
    inputs = inputs.toDF("row", "text", "seed")
    schema = StructType(
        [
            inputs.schema["row"],
            *StructType.fromDDL("piece_ids array<int>, lossless boolean"),
        ]
    )
    encoded = inputs.mapInArrow(encode_batches, schema).withColumn(
        "n_pieces", F.array_size("piece_ids")
    )
    return unpack_columns(encoded, "piece_ids", "n_pieces", "lossless")


def decode(piece_ids: Column, lattice: PieceLattice) -> Column:
    """Decode piece ids to text, preserving nulls. Invalid UTF-8, e.g. from a truncated list, becomes U+FFFD."""

    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return lattice.decode(ids)

    return F.make_valid_utf8(decode_ids(piece_ids).cast("string"))
