"""Viterbi and n-best search over a SentencePiece segmentation lattice.

An edge is either a vocabulary piece matching the text at that position, or an unknown character
(one with no single-character piece). All positions are byte offsets into the normalized text.
"""

from array import array
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa

from lateclock.llm.texts import sizes_to_offsets, to_bytes, to_lists

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10
# Words up to this length use the vectorized Viterbi pass; longer ones are processed individually.
_SHORT_WORD_BYTES = 40


class Lattice:
    """Finds the best segmentations of words, i.e. text spans whose boundaries no piece crosses."""

    def __init__(
        self,
        pieces: Mapping[bytes, int],
        scores: np.ndarray,
        byte_ids: Sequence[int],
        unknown_id: int,
    ):
        """`pieces` maps bytes to ids. Without `byte_ids`, unknown characters get `unknown_id`."""
        self.pieces, self.scores = pieces, scores
        self.byte_ids = byte_ids
        self.unknown_id = unknown_id
        self.unknown_score = (
            float(scores[list(pieces.values())].min(initial=0)) - UNKNOWN_PENALTY
        )
        self.prefixes = {
            piece[:end] for piece in pieces for end in range(1, len(piece) + 1)
        }

        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[:, 0x80:0xC0] = False
        for a, b in {prefix[-2:] for prefix in self.prefixes if len(prefix) > 1}:
            self.may_cut[a, b] = False

        # Store the trie as a hash table from (node index, byte) to child node; the root is -1.
        nodes = sorted(self.prefixes)
        node_index = {b"": -1} | {prefix: idx for idx, prefix in enumerate(nodes)}
        self.steps = pd.Index(
            [node_index[node[:-1]] * 256 + node[-1] for node in nodes], np.int64
        )
        alphabet = {text for piece in pieces if len(text := piece.decode()) == 1}
        covered = {
            piece: id_
            for piece, id_ in pieces.items()
            if alphabet.issuperset(piece.decode())
        }
        self.node_ids = np.array([covered.get(node, -1) for node in nodes], np.int32)

    def n_best(
        self, words: Sequence[bytes], n: int
    ) -> list[tuple[float, list[list[int]]]]:
        """Return the n best paths over the concatenated words as (score, ids per word), best first.

        A forward Viterbi pass computes the best score from the start to every position. A backward
        A* search then uses those scores as an exact heuristic, so complete paths are found in score
        order. Every partial path is guaranteed to achieve its estimate, so the agenda can be pruned
        to the number of paths still needed.
        """
        text = b"".join(words)
        word_offsets = list(accumulate(map(len, words), initial=0))
        forward = array("d", [0]) + array("d", [-np.inf]) * len(text)
        # At each position, bit s is set if an edge of s bytes ends there.
        incoming_edges = [0] * len(forward)
        for word_offset, word in zip(word_offsets, words, strict=False):
            for start, size, score in self._edges(word):
                end = word_offset + start + size
                incoming_edges[end] |= 1 << size
                forward[end] = max(forward[end], forward[end - size] + score)

        paths = []
        agenda = [(-forward[-1], len(text), 0.0, None)]
        while agenda:
            _, end, suffix_score, suffix = agenda.pop(0)
            if end == 0:
                ids_by_word = [[] for _ in words]
                while suffix:
                    start, ids, suffix = suffix
                    ids_by_word[bisect_right(word_offsets, start) - 1] += ids
                paths.append((suffix_score, ids_by_word))
            for size in range(1, incoming_edges[end].bit_length()):
                if incoming_edges[end] >> size & 1:
                    start = end - size
                    score, ids = self._edge(text[start:end])
                    estimate = forward[start] + score + suffix_score
                    agenda.append(
                        (-estimate, start, score + suffix_score, (start, ids, suffix))
                    )
            agenda = sorted(agenda, key=itemgetter(0, 1))[: n - len(paths)]
        return paths

    def best_paths(self, words: pa.Array) -> pa.StructArray:
        """Return each word's best path: `ids`, `score` and `lead` (margin over the second best)."""
        ids, scores, margins = self._viterbi(*to_bytes(words))
        unsolved = np.flatnonzero(np.isinf(scores))
        fallback_paths = [
            self.n_best([word], 2) for word in words.take(unsolved).to_pylist()
        ]
        scores[unsolved] = [paths[0][0] for paths in fallback_paths]
        margins[unsolved] = [
            p[0][0] - p[1][0] if len(p) > 1 else np.inf for p in fallback_paths
        ]
        take_indices = np.arange(len(words))
        take_indices[unsolved] = len(words) + np.arange(len(unsolved))
        fallback_ids = pa.array([paths[0][1][0] for paths in fallback_paths], ids.type)
        ids = pa.concat_arrays([ids, fallback_ids]).take(take_indices)
        return pa.StructArray.from_arrays(
            [ids, scores, margins], ["ids", "score", "lead"]
        )

    def _edges(self, word: bytes) -> Iterator[tuple[int, int, float]]:
        """Yield (start, size, score) for each edge, ordered by start offset."""
        start = 0
        for character in map(str.encode, word.decode()):
            if character not in self.pieces:
                yield start, len(character), self.unknown_score
            end = start + len(character)
            while end <= len(word) and (surface := word[start:end]) in self.prefixes:
                if (id_ := self.pieces.get(surface)) is not None:
                    yield start, end - start, self.scores.item(id_)
                end += 1
            start += len(character)

    def _edge(self, surface: bytes) -> tuple[float, list[int]]:
        """Return the score and token ids of the edge matching the given bytes."""
        if (id_ := self.pieces.get(surface)) is not None:
            return self.scores.item(id_), [id_]
        ids = (
            [self.byte_ids[byte] for byte in surface]
            if self.byte_ids
            else [self.unknown_id]
        )
        return self.unknown_score, ids

    def _viterbi(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Run a vectorized Viterbi pass over a batch of short words, tracking the top two scores.

        Long words and words containing an unknown character get a score of negative infinity.
        The working arrays have one entry per byte, for the paths ending at that byte.
        """
        best = np.full(len(data), -np.inf)
        second = np.full(len(data), -np.inf)
        last_id = np.zeros(len(data), np.int32)
        last_size = np.zeros(len(data), np.int8)
        word_starts = offsets[:-1]
        word_ends = offsets[1:] - 1
        has_next = np.ones(len(data), bool)
        has_next[word_ends] = False

        starts = word_starts[word_ends - word_starts < _SHORT_WORD_BYTES]
        prefix_scores = np.array([[0.0], [-np.inf]]).repeat(len(starts), axis=1)
        while len(starts):
            active = np.arange(len(starts))
            nodes = np.full(len(starts), -1)
            size = 0
            while len(active):
                pos, size = starts[active] + size, size + 1
                nodes = self.steps.get_indexer(nodes * 256 + data[pos])
                ids = self.node_ids[nodes]
                matched = np.flatnonzero((nodes >= 0) & (ids >= 0))
                ids, ends = ids[matched], pos[matched]
                top1, top2 = (
                    prefix_scores.take(active[matched], axis=1) + self.scores[ids]
                )
                prev_best = best[ends]
                second[ends] = np.maximum(
                    np.minimum(prev_best, top1), np.maximum(second[ends], top2)
                )
                improved = np.flatnonzero(top1 > prev_best)
                ends = ends[improved]
                best[ends], last_id[ends], last_size[ends] = (
                    top1[improved],
                    ids[improved],
                    size,
                )
                extendable = np.flatnonzero((nodes >= 0) & has_next[pos])
                active = active[extendable]
                nodes = nodes[extendable]
            starts = starts[has_next[starts]]
            prefix_scores = np.stack([best[starts], second[starts]])
            starts = starts + 1

        scores = best[word_ends]
        solved = np.flatnonzero(np.isfinite(scores))
        margins = np.full(len(scores), np.inf)
        margins[solved] = scores[solved] - second[word_ends[solved]]
        is_piece_end = np.zeros(len(data), bool)
        pos = word_ends[solved]
        min_pos = word_starts[solved]
        while len(pos):
            is_piece_end[pos] = True
            pos = pos - last_size[pos]
            pos, min_pos = pos[pos >= min_pos], min_pos[pos >= min_pos]
        return (
            to_lists(last_id[is_piece_end], sizes_to_offsets(is_piece_end)[offsets]),
            scores,
            margins,
        )
