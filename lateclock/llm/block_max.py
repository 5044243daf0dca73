"""Block-max inverted index for exact top-k dot products on sparse vectors with positive weights."""

import numpy as np

from lateclock.llm.texts import sizes_to_offsets, concat_ranges

BLOCK_ROWS = 64
ROUNDING_TOLERANCE = 1e-12


class BlockMaxIndex:
    """Inverted index that splits posting lists into row blocks and stores each block's max weight.

    The maxima give an upper bound on the score of any row in a block. Search scans blocks in
    descending order of upper bound and prunes those below the current k-th best score. Rows are
    clustered by their highest-weighted term to keep the bounds tight.
    """

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        """Index the entries `(rows[i], terms[i], weights[i])` of a sparse matrix."""
        by_weight = np.lexsort((terms, -weights, rows))
        max_entries = by_weight[np.diff(rows[by_weight], prepend=-1) != 0]
        self.rows = rows[
            max_entries[np.lexsort((-weights[max_entries], terms[max_entries]))]
        ]
        row_to_position = np.zeros(rows.max(initial=0) + 1, np.int32)
        row_to_position[self.rows] = np.arange(len(self.rows))
        positions = row_to_position[rows]

        self.n_blocks = -(-len(self.rows) // BLOCK_ROWS)
        term_block_ids = (
            terms.astype(np.int64) * self.n_blocks + positions // BLOCK_ROWS
        )
        order = np.lexsort((positions, terms))
        self.places = positions[order]
        self.weights = weights[order]
        self.starts = sizes_to_offsets(
            np.bincount(term_block_ids, minlength=n_terms * self.n_blocks)
        )
        maxima = np.zeros(n_terms * self.n_blocks)
        np.maximum.at(maxima, term_block_ids, weights)
        self.maxima = maxima.reshape(n_terms, self.n_blocks)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k rows and scores by positive dot product. Lower row ids win ties."""
        upper_bounds = weights @ self.maxima[terms]
        pending_blocks = np.flatnonzero(upper_bounds)
        pending_blocks = pending_blocks[np.argsort(-upper_bounds[pending_blocks])]
        rows, scores = np.empty(0, np.int64), np.empty(0)
        batch_size, threshold = 4, 0.0
        while len(pending_blocks):
            new_rows, new_scores = self._score(
                terms, weights, pending_blocks[:batch_size], threshold
            )
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(top_k) == k:
                threshold = scores[-1] * (1 - ROUNDING_TOLERANCE)
            pending_blocks = pending_blocks[batch_size:]
            pending_blocks = pending_blocks[upper_bounds[pending_blocks] > threshold]
            batch_size *= 4
        return rows, scores

    def _score(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        blocks: np.ndarray,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the terms' postings in `blocks` and return rows and scores above the threshold."""
        term_block_ids = (terms[:, None] * self.n_blocks + blocks).ravel()
        starts = self.starts[term_block_ids]
        sizes = self.starts[term_block_ids + 1] - starts
        postings = concat_ranges(starts, sizes)
        term_idx, block_idx = np.divmod(
            np.repeat(np.arange(len(term_block_ids)), sizes), len(blocks)
        )
        slots = block_idx * BLOCK_ROWS + self.places[postings] % BLOCK_ROWS
        scores = np.bincount(slots, weights[term_idx] * self.weights[postings])
        hits = np.flatnonzero(scores > threshold)
        positions = blocks[hits // BLOCK_ROWS] * BLOCK_ROWS + hits % BLOCK_ROWS
        return self.rows[positions], scores[hits]
