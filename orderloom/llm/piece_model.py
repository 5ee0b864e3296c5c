"""The merge table of a SentencePiece BPE model, and a merge queue that encodes batches of texts with dropout."""

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from orderloom.llm.batches import lengths_to_offsets, splitmix64_hash

_SPACE_MARK = "▁"
_CODE_POINTS = 0x110000
_NO_MERGE = 2**31 - 1
_POSITION_MASK = 2**32 - 1
_LONGEST_SCANNED_SEGMENT = 64
_PAIR_SLOTS = 2**18
_PROBE = "Unquestionably,  the ﬁrst 12 Überraschungen outlasted\teverything."


class PieceModel:
    """A BPE vocabulary with byte fallback. Texts are not normalized, so decoding restores them exactly."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.unknown = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if (self.byte_ids == self.unknown).any():
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text without loss."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        ]
        vocab = {model.id_to_piece(i).replace(_SPACE_MARK, " "): i for i in regular_ids}

        bytes_by_id = {i: piece.encode() for piece, i in vocab.items()} | {
            i: [b] for b, i in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(
            [list(bytes_by_id.get(i, ())) for i in range(len(model))],
            pa.list_(pa.uint8()),
        )
        self.character_ids = np.full(_CODE_POINTS, self.unknown, np.int32)
        for piece in filter(lambda piece: len(piece) == 1, vocab):
            self.character_ids[ord(piece)] = vocab[piece]
        self.ranks = np.full(len(model), _NO_MERGE, np.int64)
        self.ranks[regular_ids] = np.unique(
            [-model.get_score(i) for i in regular_ids], return_inverse=True
        )[1]
        self._index_merges(vocab)
        char_bigrams = np.array(
            [pair for piece in vocab for pair in pairwise(map(ord, piece))], int
        ).reshape(-1, 2)
        self._inner_pairs = np.zeros(_PAIR_SLOTS, bool)
        self._inner_pairs[_pair_slots(*self.character_ids[char_bigrams].T)] = True
        probe_ids = self.encode([_PROBE], np.zeros(1, np.uint64), dropout=0)[0].as_py()
        if probe_ids != model.encode(_PROBE) or any(
            " " in piece.lstrip(" ") for piece in vocab
        ):
            raise ValueError(
                f"{model_file} is not a BPE model that leaves text as it is and keeps words apart."
            )

    def encode(
        self, texts: Sequence[str], seeds: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text as token ids. Its uint64 seed determines which merges are skipped, at rate ``dropout``."""
        lengths = np.array([len(text) + bool(text) for text in texts], np.int64)
        code_points = np.frombuffer(
            "".join(f" {text}" for text in texts if text).encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(lengths)
        merge_queue = _MergeQueue(
            self, self.character_ids.take(code_points), offsets, seeds, dropout
        )
        positions = merge_queue.run()
        ids = merge_queue.symbols.take(positions)
        offsets = np.searchsorted(positions, offsets)

        unknown_indices = np.flatnonzero(ids == self.unknown)
        unknown_code_points = code_points[positions[unknown_indices]]
        token_counts = np.ones(len(ids), np.int64)
        token_counts[unknown_indices] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_code_points, side="right"
        )
        ids = np.repeat(ids, token_counts)
        ids[ids == self.unknown] = self.byte_ids[
            list(unknown_code_points.tobytes().decode("utf-32-le").encode())
        ]
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(token_counts)[offsets], pa.int32()), ids
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids. Control ids and nulls produce no text, and invalid UTF-8 becomes U+FFFD."""
        token_bytes = self.spellings.take(ids.flatten())
        buffer = token_bytes.flatten().to_numpy().tobytes()
        offsets = token_bytes.offsets.to_numpy()[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            buffer[start:end].decode(errors="replace").removeprefix(" ")
            for start, end in zip(offsets, offsets[1:])
        ]

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair of adjacent symbols, or the unknown id if there is no merge."""
        slots = self._row_starts.take(left) + right
        return np.where(
            self._slot_rows.take(slots) == left,
            self._slot_pieces.take(slots),
            self.unknown,
        )

    def may_share_a_piece(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each character bigram may occur in a piece. Hash collisions can only cause false positives."""
        return self._inner_pairs.take(_pair_slots(left, right))

    def _index_merges(self, vocab: dict[str, int]) -> None:
        """Pack the sparse merge table into one array by row displacement, shifting each row until it has no collisions."""
        rows = defaultdict(dict)
        for piece, piece_id in vocab.items():
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    rows[vocab[piece[:split]]][vocab[piece[split:]]] = piece_id
        self._row_starts = np.zeros(len(self.ranks), np.int64)
        slots, start = {}, 0
        for left, row in sorted(rows.items(), key=lambda item: -len(item[1])):
            while any(start + right in slots for right in row):
                start += 1
            self._row_starts[left] = start
            slots.update(
                {start + right: (left, piece_id) for right, piece_id in row.items()}
            )
        table = np.full((start + len(self.ranks), 2), -1, np.int32)
        table[list(slots)] = list(slots.values())
        self._slot_rows, self._slot_pieces = table.T.copy()


class _MergeQueue:
    """A linked list of symbols that tracks each symbol's pending merge with its successor.

    The lowest-rank merge is applied first, with ties broken by leftmost position. No merge can span a character bigram
    that occurs in no piece, so the segments between such boundaries are independent, and all short segments advance
    together in one vectorized step. This splits prose into words, and splits text without spaces, such as encoded
    data, into segments of similar length.
    """

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray,
        dropout: float,
    ):
        n_symbols = len(symbols)
        self.model = model
        self.skip_below = min(int(dropout * 2**64), 2**64 - 1)
        # Append a sentinel that never merges, which acts as the neighbour beyond either end of a segment.
        self.symbols = np.append(symbols, np.int32(model.unknown))
        is_boundary = ~model.may_share_a_piece(np.roll(self.symbols, 1), self.symbols)
        is_boundary[offsets] = True
        self.bounds = np.flatnonzero(is_boundary)
        self.successor = np.arange(1, n_symbols + 2)
        self.predecessor = np.arange(-1, n_symbols)
        self.successor[self.bounds - 1] = self.predecessor[self.bounds] = n_symbols
        self.alive = np.ones(n_symbols, bool)
        base_keys = np.repeat(seeds - offsets[:-1].view(np.uint64), np.diff(offsets))
        self.place_keys = np.append(base_keys, np.uint64(0)) + np.arange(
            n_symbols + 1, dtype=np.uint64
        )
        self.place_keys *= 0x9E3779B97F4A7C15
        self.pieces, self.priorities = self._candidates(np.arange(n_symbols + 1))

    def run(self) -> np.ndarray:
        """Apply all merges and return the positions of the remaining symbols."""
        segments = np.column_stack([self.bounds[:-1], self.bounds[1:]])
        lengths = np.diff(self.bounds)
        self._run_by_heaps(segments[lengths > _LONGEST_SCANNED_SEGMENT])
        segments = segments[(lengths > 1) & (lengths <= _LONGEST_SCANNED_SEGMENT)]
        while len(segments):
            best_priorities = np.minimum.reduceat(self.priorities, segments.ravel())[
                ::2
            ]
            active_indices = np.flatnonzero(best_priorities < _NO_MERGE << 32)
            self._merge(best_priorities.take(active_indices) & _POSITION_MASK)
            segments = segments.take(active_indices, axis=0)
        return np.flatnonzero(self.alive)

    def _run_by_heaps(self, segments: np.ndarray) -> None:
        """Merge long segments using one heap each, since rescanning them at every step would take quadratic time."""
        heaps = [
            np.sort(self.priorities[start:end]).tolist() for start, end in segments
        ]
        while heaps := [heap for heap in heaps if self._has_merge(heap)]:
            changed_positions = self._merge(
                np.array([heap[0] for heap in heaps]) & _POSITION_MASK
            )
            for heap, priority in zip(
                heaps * 2, self.priorities[changed_positions].tolist()
            ):
                if priority < _NO_MERGE << 32:
                    heapq.heappush(heap, priority)

    def _has_merge(self, heap: list[int]) -> bool:
        while heap and heap[0] != self.priorities[heap[0] & _POSITION_MASK]:
            heapq.heappop(heap)
        return bool(heap) and heap[0] < _NO_MERGE << 32

    def _merge(self, positions: np.ndarray) -> np.ndarray:
        """Merge each position with its successor, and return the positions whose pending merge has changed."""
        removed_positions = self.successor.take(positions)
        next_positions = self.successor.take(removed_positions)
        self.symbols[positions] = self.pieces.take(positions)
        self.alive[removed_positions], self.priorities[removed_positions] = (
            False,
            _NO_MERGE << 32,
        )
        self.successor[positions], self.predecessor[next_positions] = (
            next_positions,
            positions,
        )
        changed_positions = np.concatenate(
            [self.predecessor.take(positions), positions]
        )
        self.pieces[changed_positions], self.priorities[changed_positions] = (
            self._candidates(changed_positions)
        )
        return changed_positions

    def _candidates(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged piece and priority at each position, applying dropout by a hash of position and piece."""
        pieces = self.model.merged(
            self.symbols.take(positions),
            self.symbols.take(self.successor.take(positions)),
        )
        if self.skip_below:
            hashes = splitmix64_hash(
                self.place_keys.take(positions) + pieces.astype(np.uint64)
            )
            pieces = np.where(hashes <= self.skip_below, self.model.unknown, pieces)
        return pieces, (self.model.ranks.take(pieces) << 32) | positions


def _pair_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) * 40_503 + right) & (_PAIR_SLOTS - 1)
