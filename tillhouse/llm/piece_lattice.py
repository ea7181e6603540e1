"""Sample segmentations from the lattice of all pieces that match a text (Kudo, 2018).

Forward filtering sums the weights of all segmentations up to each byte. Backward sampling then starts
at the end and picks each piece in proportion to the total weight of the paths ending in it, giving an
exact sample of the full segmentation. Every path must split between two bytes that are not adjacent
in any piece, so texts divide into short, independent *units*. The lattice of each distinct unit is
built once per batch, and each step is vectorised across units.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import compute_offsets, iter_batch_slices

BATCH_BYTES = 2**20

_NO_PIECE = -1
# Sentinel that precedes each unit as its lattice's start node. It is invalid UTF-8, so no piece contains it.
_BOUNDARY = 0xFF
# Low enough that byte fallback is used only where no piece matches.
_BYTE_LOG_WEIGHT = -1000.0


class PieceLattice:
    """Sampling encoder and decoder for a subword vocabulary.

    `surfaces` holds the bytes for each id, `log_weights` the log weights of the ids that can match
    text, and `byte_ids` the ids of the 256 raw bytes. A space is prepended to each text so that its
    first word is segmented like any other.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        log_weights: Mapping[int, float],
        byte_ids: Sequence[int],
    ):
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._lengths = np.array([*map(len, surfaces), 1], np.int32)
        self._log_weights = np.full(len(surfaces) + 1, -np.inf)
        self._log_weights[list(byte_ids)] = _BYTE_LOG_WEIGHT
        self._log_weights[list(log_weights)] = list(log_weights.values())

        piece_to_id = {surfaces[piece_id]: piece_id for piece_id in log_weights}
        self._one_byte = np.array(
            [piece_to_id.get(bytes([byte]), byte_ids[byte]) for byte in range(256)],
            np.int32,
        )
        # Build a trie. The child of node n for byte b is 1 + the position of n * 256 + b in `_steps`.
        prefixes = sorted(
            {piece[:end] for piece in piece_to_id for end in range(len(piece) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [prefix_to_node[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]],
            dtype=np.int64,
        )
        self._first_node = self._steps.get_indexer(np.arange(256)) + 1
        self._piece_at = np.array(
            [piece_to_id.get(prefix, _NO_PIECE) for prefix in prefixes], np.int32
        )
        self._is_break = np.ones(2**16, bool)
        self._is_break[
            [
                left << 8 | right
                for piece in piece_to_id
                for left, right in zip(piece, piece[1:])
            ]
        ] = False

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        """Sample one segmentation per text, determined only by that text and its seed."""
        prefixed_texts = [b" " + text if text else b"" for text in texts.to_pylist()]
        data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
        text_offsets = compute_offsets([len(text) for text in prefixed_texts])
        breaks = np.ones(len(data) + 1, bool)
        breaks[1:-1] = self._is_break[data[:-1].astype(np.uint16) << 8 | data[1:]]
        breaks[text_offsets] = True
        unit_offsets = np.flatnonzero(breaks)
        units = pa.Array.from_buffers(
            pa.large_binary(),
            len(unit_offsets) - 1,
            [None, pa.py_buffer(unit_offsets), pa.py_buffer(data)],
        )
        # A unit's salt plus a byte's offset in the batch equals the seed plus that byte's offset in its text.
        salts = np.repeat(
            seeds - text_offsets[:-1],
            np.diff(np.searchsorted(unit_offsets, text_offsets)),
        )

        piece_by_end = np.full(len(data), _NO_PIECE, np.int32)
        for batch_slice in iter_batch_slices(np.diff(unit_offsets), BATCH_BYTES):
            self._sample_units(
                units[batch_slice],
                unit_offsets[1:][batch_slice] - 1,
                salts[batch_slice],
                piece_by_end,
            )
        ends = np.flatnonzero(piece_by_end != _NO_PIECE)
        offsets = pa.array(np.searchsorted(ends, text_offsets), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, piece_by_end[ends], mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, skipping null, control and unknown ids."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        )
        pieces = self._surfaces.take(pc.if_else(in_vocab, flat_ids, None)).fill_null(
            b""
        )
        offsets = compute_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        piece_lists = pa.LargeListArray.from_arrays(offsets, pieces, mask=ids.is_null())
        joined = pc.binary_join(piece_lists, pa.scalar(b"", pa.large_binary()))
        return pa.array(
            [text and text.removeprefix(b" ") for text in joined.to_pylist()],
            pa.binary(),
        )

    def _sample_units(
        self,
        units: pa.Array,
        positions: np.ndarray,
        salts: np.ndarray,
        piece_by_end: np.ndarray,
    ) -> None:
        """Sample pieces for `units`, whose last bytes are at `positions`, and write their ids to `piece_by_end`."""
        encoded = units.dictionary_encode()
        boundary = bytes([_BOUNDARY])
        data = np.frombuffer(
            boundary.join([b"", *encoded.dictionary.to_pylist(), b""]), np.uint8
        )
        boundary_offsets = compute_offsets(
            pc.binary_length(encoded.dictionary).to_numpy() + 1
        )
        is_unit_byte = np.ones(len(data), bool)
        is_unit_byte[boundary_offsets] = False
        incoming = self._incoming_pieces(data)
        cdf = self._filter_forward(incoming, boundary_offsets[:-1] + 1, is_unit_byte)

        nodes = boundary_offsets[1:][encoded.indices.to_numpy()] - 1
        while nodes.size:
            slots = (
                cdf.take(nodes, axis=1) <= _splitmix64_uniform(salts + positions)
            ).sum(axis=0, dtype=np.uint8)
            piece_by_end[positions] = piece_ids = incoming[slots, nodes]
            lengths = self._lengths[piece_ids]
            nodes = nodes - lengths
            positions = positions - lengths
            (active,) = is_unit_byte[nodes].nonzero()
            nodes = nodes[active]
            positions = positions[active]
            salts = salts[active]

    def _incoming_pieces(self, data: np.ndarray) -> np.ndarray:
        """Return a matrix whose column i lists the pieces ending at byte i of `data`, padded with `_NO_PIECE`."""
        counts, matches = np.ones(len(data), np.uint8), []
        ends = np.arange(len(data))
        nodes = self._first_node[data]
        while (active := nodes.nonzero()[0]).size:
            ends = ends[active] + 1
            nodes = self._steps.get_indexer(nodes[active] << 8 | data[ends]) + 1
            piece_ids = self._piece_at[nodes]
            (matched,) = (piece_ids != _NO_PIECE).nonzero()
            match_ends = ends[matched]
            matches.append((counts[match_ends], match_ends, piece_ids[matched]))
            counts[match_ends] += 1
        incoming = np.full((counts.max(), len(data)), _NO_PIECE, np.int32)
        incoming[0] = self._one_byte[data]
        for slots, match_ends, piece_ids in matches:
            incoming[slots, match_ends] = piece_ids
        return incoming

    def _filter_forward(
        self, incoming: np.ndarray, nodes: np.ndarray, is_unit_byte: np.ndarray
    ) -> np.ndarray:
        """Return the cumulative distribution over each byte's incoming pieces, given that a piece ends there."""
        log_totals = np.zeros(incoming.shape[1])
        cdf = np.empty(incoming.shape, np.float32)
        while nodes.size:
            piece_ids = incoming.take(nodes, axis=1)
            log_weights = log_totals.take(
                nodes - self._lengths.take(piece_ids)
            ) + self._log_weights.take(piece_ids)
            max_log_weights = log_weights.max(axis=0)
            cumulative_weights = np.exp(log_weights - max_log_weights).cumsum(axis=0)
            log_totals[nodes] = max_log_weights + np.log(cumulative_weights[-1])
            cdf[:, nodes] = cumulative_weights / cumulative_weights[-1]
            nodes = nodes[is_unit_byte[nodes + 1]] + 1
        return cdf


def _splitmix64_uniform(counters: np.ndarray) -> np.ndarray:
    """Hash each counter to a uniform value in [0, 1) using the SplitMix64 constants."""
    state = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return (state >> 40).astype(np.float32) / 2**24
