"""Marginal likelihood of a string under a unigram subword model, summed over all segmentations.

The segmentations form a lattice with a node at every byte boundary and an edge for every matching
piece (Kudo, 2018). The forward algorithm sums over its paths in log space. It is vectorised across
a batch of strings and advances one position at a time.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from scansift.llm.batches import utf8_bytes

# Each word is prefixed with a space, and a single line feed marks the end of the text.
WORD_START, TEXT_END = " ", "\n"


def read_piece_scores(path: str) -> dict[bytes, float]:
    """Load the pieces of a SentencePiece model file with their natural log probabilities.

    Unigram models store these directly. BPE models store only ranks, so their scores are derived
    from Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == scores.round()).all():
        scores = -np.log(np.arange(1, len(ids) + 1))
    pieces = (model.id_to_piece(i).replace("▁", WORD_START).encode() for i in ids)
    return dict(zip(pieces, scores.tolist(), strict=True))


@dataclass(frozen=True)
class PieceModel:
    """Subword pieces with log probabilities, and a trie to look up those ending at a position."""

    pieces: list[bytes]
    log_probabilities: np.ndarray
    trie_steps: np.ndarray
    """Sorted edges ``256 * node + byte`` of reversed pieces; edge ``n`` leads to node ``n + 1``."""
    node_pieces: np.ndarray
    """For each node, the piece ids on its path from the root, padded with -1."""

    @classmethod
    def of(cls, scores: Mapping[bytes, float]) -> "PieceModel":
        """Normalise log scores into a model that gives every string a non-zero probability.

        Pieces that cross a word boundary are dropped, and missing bytes get the minimum score.
        """
        delimiters = set((WORD_START + TEXT_END).encode())
        vocab = {
            p: score
            for p, score in scores.items()
            if p and delimiters.isdisjoint(p[1:])
        }
        min_score = min(vocab.values(), default=0.0)
        vocab = {bytes([byte]): min_score for byte in range(256)} | vocab
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(vocab)}

        suffixes = {piece[start:] for piece in vocab for start in range(len(piece))}
        nodes, edges, matches = {b"": 0}, [], [[]]
        for suffix in sorted(suffixes, key=lambda suffix: (len(suffix), suffix[::-1])):
            parent, nodes[suffix] = nodes[suffix[1:]], len(nodes)
            edges.append(256 * parent + suffix[0])
            matches.append(
                matches[parent] + [piece_ids[suffix]]
                if suffix in piece_ids
                else matches[parent]
            )
        width = max(map(len, matches))
        padded = np.array(
            [row + [-1] * (width - len(row)) for row in matches], np.int32
        )
        logits = np.array(list(vocab.values()))
        return cls(
            list(vocab), logits - np.logaddexp.reduce(logits), np.array(edges), padded
        )

    def reweighted(self, counts: np.ndarray, prior_weight: float) -> "PieceModel":
        """Return a model re-estimated from ``counts``, with these probabilities as a prior."""
        smoothed_counts = counts + prior_weight * np.exp(self.log_probabilities)
        return replace(
            self, log_probabilities=np.log(smoothed_counts / smoothed_counts.sum())
        )


class Lattice:
    """Segmentation lattices for a batch of strings, each of which starts a word or ends a text."""

    def __init__(self, model: PieceModel, strings: pa.Array) -> None:
        data, self._lengths = utf8_bytes(strings)
        self._node_pieces = model.node_pieces
        # The padding piece (id -1) has zero probability and zero length.
        self._scores = np.r_[model.log_probabilities, -np.inf]
        self._widths = np.array([*map(len, model.pieces), 0])

        # A string of n bytes has n + 1 boundaries; its start is not shared with the previous one.
        byte_offsets = np.cumsum(self._lengths) - self._lengths
        self._starts = byte_offsets + np.arange(len(strings))
        self._nodes = np.insert(_deepest_nodes(model.trie_steps, data), byte_offsets, 0)
        self._forward = np.zeros(len(self._nodes))
        for boundaries in self._borders_by_position():
            _, _, path_scores = self._edges_into(boundaries)
            max_scores = path_scores.max(axis=1)
            self._forward[boundaries] = max_scores + np.log(
                np.exp(path_scores - max_scores[:, None]).sum(axis=1)
            )

    def log_likelihoods(self) -> np.ndarray:
        """Return each string's natural log probability, marginalised over all segmentations."""
        return self._forward[self._starts + self._lengths]

    def expected_uses(self, string_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the strings by ``string_counts``."""
        piece_counts = np.zeros(len(self._scores))
        flow = np.zeros(len(self._nodes))
        flow[self._starts + self._lengths] = string_counts
        for boundaries in self._borders_by_position(backwards=True):
            pieces, origins, path_scores = self._edges_into(boundaries)
            edge_flow = flow[boundaries, None] * np.exp(
                path_scores - self._forward[boundaries, None]
            )
            np.add.at(flow, origins.ravel(), edge_flow.ravel())
            np.add.at(piece_counts, pieces.ravel(), edge_flow.ravel())
        return piece_counts[:-1]

    def _borders_by_position(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """For n = 1, 2, ..., yield the boundary after n bytes of every string at least n long."""
        by_length = np.argsort(self._lengths)
        starts = self._starts[by_length]
        lengths = self._lengths[by_length]
        positions = range(1, lengths.max(initial=0) + 1)
        for position in reversed(positions) if backwards else positions:
            yield starts[lengths.searchsorted(position) :] + position

    def _edges_into(
        self, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece id, start boundary and forward log probability of each incoming edge."""
        pieces = self._node_pieces[self._nodes[boundaries]]
        origins = boundaries[:, None] - self._widths[pieces]
        return pieces, origins, self._forward[origins] + self._scores[pieces]


def _deepest_nodes(edges: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the deepest trie node reached by matching backwards from each byte."""
    nodes = np.zeros(len(data), np.int64)
    active = np.arange(len(data))
    depth = 0
    while len(active := active[active >= depth]):
        edge_keys = 256 * nodes[active] + data[active - depth]
        edge_indices = edges.searchsorted(edge_keys).clip(max=len(edges) - 1)
        has_edge = edges[edge_indices] == edge_keys
        active = active[has_edge]
        nodes[active] = edge_indices[has_edge] + 1
        depth += 1
    return nodes
