"""SentencePiece vocabulary lookup and a lattice of all possible word segmentations."""

from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tripmart.llm.arrays import GOLDEN_RATIO, offsets, splitmix64

_SPACE_MARK = "▁"
_CHARACTER_BITS = 21
_UNKNOWN_PENALTY = 10.0


class Suffixes:
    """The distinct suffixes of a list of words, with ids ordered by length. Id 0 is the empty suffix.

    Suffix `s` is `character[s]` followed by suffix `rest[s]`. Suffixes of equal length lie between consecutive
    `length_bounds`, and `of_word[w]` is the suffix that spans all of word `w`.
    """

    def __init__(self, words: Sequence[str]) -> None:
        word_offsets = offsets(np.fromiter(map(len, words), np.int64))
        characters = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        self.of_word = np.zeros(len(words), np.int64)
        self.length_bounds = [1]
        keys = [np.zeros(1, np.int64)]
        word_ids = np.arange(len(words))
        positions = word_offsets[1:] - 1
        while len(word_ids):
            codes, uniques = pd.factorize(
                self.of_word[word_ids] << _CHARACTER_BITS | characters[positions]
            )
            self.of_word[word_ids] = codes + self.length_bounds[-1]
            self.length_bounds.append(self.length_bounds[-1] + len(uniques))
            keys.append(uniques)
            remaining = np.flatnonzero(positions > word_offsets[word_ids])
            word_ids = word_ids[remaining]
            positions = positions[remaining] - 1
        self.rest, self.character = np.divmod(
            np.concatenate(keys), 1 << _CHARACTER_BITS
        )


class PieceModel:
    """A SentencePiece vocabulary with log probabilities and a trie for prefix matching.

    Unigram models provide probabilities directly. BPE models provide only ranks, so a Zipf distribution is assumed.
    """

    def __init__(self, model_file: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model_file)
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        self._byte_ids = np.full(256, -1, np.int32)
        pieces: dict[int, str] = {}
        surfaces = [b""] * processor.get_piece_size()
        for piece_id in range(len(surfaces)):
            if processor.is_byte(piece_id):
                surfaces[piece_id] = bytes(
                    [int(processor.id_to_piece(piece_id).strip("<>"), 16)]
                )
                self._byte_ids[surfaces[piece_id][0]] = piece_id
            elif processor.is_unknown(piece_id):
                surfaces[piece_id] = processor.decode([piece_id]).encode()
            elif not (processor.is_control(piece_id) or processor.is_unused(piece_id)):
                pieces[piece_id] = processor.id_to_piece(piece_id).replace(
                    _SPACE_MARK, " "
                )
                surfaces[piece_id] = pieces[piece_id].encode()
        self._surfaces = pa.array(surfaces, pa.binary())
        self.log_probability = self._log_probabilities(list(pieces))
        self._trie, self._piece_at = _build_trie(pieces)
        self._is_seam = _build_boundary_table(pieces.values())

    def _log_probabilities(self, piece_ids: list[int]) -> np.ndarray:
        """Return log probabilities indexed by piece id. The last entry (-1) is for out-of-vocabulary characters."""
        scores = np.array(
            [self._processor.get_score(piece_id) for piece_id in piece_ids]
        )
        if np.all(scores == np.round(scores)):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        table = np.full(len(self._surfaces) + 1, scores.min() - _UNKNOWN_PENALTY)
        table[piece_ids] = scores
        return table

    def normalise(self, text: bytes) -> bytes:
        """Apply the model's normalisation rules and replace its space markers with plain spaces."""
        return (
            self._processor.normalize(text).replace(_SPACE_MARK.encode(), b" ")
            if text
            else b""
        )

    def seams(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs in normalised text that are always piece boundaries."""
        return self._is_seam.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def find_pieces(self, suffixes: Suffixes) -> tuple[np.ndarray, ...]:
        """Find all pieces that match the start of each suffix, longest first.

        Returns arrays of suffix ids, remaining suffix ids and piece ids. An out-of-vocabulary first character
        is treated as a piece with id -1.
        """
        source = remainder = np.arange(1, len(suffixes.rest))
        node = np.zeros(len(source), np.int64)
        matches = []
        while len(source) or not matches:
            node = (
                self._trie.get_indexer(
                    node << _CHARACTER_BITS | suffixes.character[remainder]
                )
                + 1
            )
            piece = self._piece_at[node]
            remainder = suffixes.rest[remainder]
            hits = np.flatnonzero(piece >= 0) if matches else slice(None)
            matches.append((source[hits], remainder[hits], piece[hits]))
            active = np.flatnonzero((node > 0) & (remainder > 0))
            source = source[active]
            remainder = remainder[active]
            node = node[active]
        return tuple(map(np.concatenate, zip(*reversed(matches))))

    def piece_ids(self, paths: Sequence[np.ndarray]) -> pa.ListArray:
        """Convert each path's labels to piece ids. Unknown characters use byte fallback if available, else `unk_id`."""
        ids = np.concatenate(paths)
        path_offsets = offsets([len(path) for path in paths])
        unknown = np.flatnonzero(ids < 0)
        if self._byte_ids.min() < 0:
            ids[unknown] = self._processor.unk_id()
        else:
            fallback_bytes = np.frombuffer(
                (~ids[unknown]).astype("<i4").tobytes().decode("utf-32-le").encode(),
                np.uint8,
            )
            is_lead = fallback_bytes & 0xC0 != 0x80
            ids[unknown] = self._byte_ids[fallback_bytes[is_lead]]
            insert_after = unknown[is_lead.cumsum()[~is_lead] - 1]
            ids = np.insert(
                ids, insert_after + 1, self._byte_ids[fallback_bytes[~is_lead]]
            )
            path_offsets += np.searchsorted(insert_after, path_offsets)
        return pa.ListArray.from_arrays(path_offsets.astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> list[bytes | None]:
        """Decode each list of ids to text, or to None if the list is null or contains a null or out-of-range id."""
        flat_ids = ids.flatten()
        is_valid = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        )
        surfaces = self._surfaces.take(pc.if_else(is_valid, flat_ids, None))
        list_offsets = offsets(ids.value_lengths().fill_null(0).to_numpy(), np.int32)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(list_offsets, surfaces, mask=ids.is_null()), b""
        ).to_pylist()
        return (
            [text and text.removeprefix(b" ") for text in texts]
            if self._adds_space
            else texts
        )


def _build_trie(pieces: dict[int, str]) -> tuple[pd.Index, np.ndarray]:
    """Return the trie's transitions and the id of the piece ending at each node. Transition `n` leads to node `n + 1`."""
    transitions: dict[int, int] = {}
    terminals = {}
    for piece_id, piece in pieces.items():
        node = 0
        for character in piece:
            node = transitions.setdefault(
                node << _CHARACTER_BITS | ord(character), len(transitions) + 1
            )
        terminals[node] = piece_id
    piece_by_node = np.full(len(transitions) + 1, -1, np.int32)
    piece_by_node[list(terminals)] = list(terminals.values())
    return pd.Index(list(transitions)), piece_by_node


def _build_boundary_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table marking byte pairs that occur in no piece and whose second byte starts a character."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_boundary[pair] = False
    return is_boundary


class Walk(NamedTuple):
    """A lattice path for a sequence of words. Word `w` uses `edges[word_start[w] : word_start[w + 1]]`."""

    edges: np.ndarray
    word_start: np.ndarray


class Lattice:
    """A segmentation lattice for a set of distinct words. Each edge is a piece leading from a suffix to a shorter one.

    Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices, and each
    distinct suffix is built only once. A path's weight is the product of its piece probabilities raised to the
    power `alpha`. A backward pass sums these weights to give each edge its exact probability among the outgoing
    edges of its suffix, which span the half-open range from `first_sibling[edge]` to `end_sibling[edge]`.

    An edge's `label` is its piece id, or the bitwise complement of an out-of-vocabulary code point. Its `next_edge`
    is the first outgoing edge of its target, or -1 at the end of the word.
    """

    def __init__(self, model: PieceModel, words: Sequence[str], alpha: float) -> None:
        suffixes = Suffixes(words)
        source, target, piece = model.find_pieces(suffixes)
        order = np.argsort(source, kind="stable")
        source = source[order]
        target = target[order]
        piece = piece[order]
        out_degree = np.bincount(source, minlength=1)
        edge_offsets = offsets(out_degree)

        log_weight = alpha * model.log_probability[piece]
        backward_scores = np.zeros(len(out_degree))
        for low, high in pairwise(suffixes.length_bounds):
            edges = slice(edge_offsets[low], edge_offsets[high])
            edge_scores = log_weight[edges] + backward_scores[target[edges]]
            backward_scores[low:high] = np.logaddexp.reduceat(
                edge_scores, edge_offsets[low:high] - edge_offsets[low]
            )

        self._word_entry = edge_offsets[suffixes.of_word]
        self.first_sibling = edge_offsets[source]
        self.end_sibling = edge_offsets[source + 1]
        self.next_edge = np.where(target > 0, edge_offsets[target], -1)
        self.label = np.where(piece >= 0, piece, ~suffixes.character[source]).astype(
            np.int32
        )
        self.log_probability = np.minimum(
            log_weight + backward_scores[target] - backward_scores[source], 0
        )
        self.log_alternatives = np.log(
            np.maximum(-np.expm1(self.log_probability), np.finfo(float).eps)
        )
        self.log_alternatives[edge_offsets[:-1][out_degree == 1]] = -np.inf
        self._share = np.exp(self.log_probability)
        self._share[edge_offsets[2:] - 1] = np.inf

    def random_walk(self, words: np.ndarray, seeds: np.ndarray) -> Walk:
        """Sample a segmentation for each of `words` in one vectorized walk. A word's sample depends only on its seed."""
        active = np.arange(len(words))
        edge = self._word_entry[words]
        lengths = np.zeros(len(words), np.int64)
        steps = []
        while len(active):
            seeds = seeds + GOLDEN_RATIO
            residual = splitmix64(seeds) * 2.0**-64 - self._share[edge]
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edge[pending] += 1
                residual[pending] -= self._share[edge[pending]]
                pending = pending[residual[pending] >= 0]
            steps.append((active, edge))
            lengths[active] = len(steps)
            edge = self.next_edge[edge]
            remaining = np.flatnonzero(edge >= 0)
            active = active[remaining]
            edge = edge[remaining]
            seeds = seeds[remaining]
        word_start = offsets(lengths)
        edges = np.empty(word_start[-1], np.int64)
        for step, (active, edge) in enumerate(steps):
            edges[word_start[active] + step] = edge
        return Walk(edges, word_start)
