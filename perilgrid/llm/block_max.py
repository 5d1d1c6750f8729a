"""Exact top-k search by inner product in a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from perilgrid.llm.arrays import concat_ranges

BLOCK_ROWS = 64


class BlockMaxIndex:
    """Inverted index of sparse vectors with positive weights, with one posting list per term.

    Posting lists are split into blocks of consecutive rows, and each block stores its maximum
    weight. The maxima give an upper bound on a query's scores in a block without reading it.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_rows: int = BLOCK_ROWS,
    ):
        order = np.lexsort((rows, terms))
        self._rows = rows[order]
        self._weights = weights[order]
        self._block_rows = block_rows
        n_blocks = rows.max(initial=0) // block_rows + 1
        term_block_ids = terms[order] * n_blocks + self._rows // block_rows
        self._starts = np.searchsorted(
            term_block_ids, np.arange(n_terms * n_blocks + 1)
        )
        self._maxima = np.zeros((n_terms, n_blocks))
        np.maximum.at(self._maxima.ravel(), term_block_ids, self._weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` positive-scoring rows and their scores. Ties go to the lower row.

        Blocks are scored in growing batches by descending upper bound, until none can improve the top k.
        Bounds and scores sum terms in the same order, so rounding cannot push a score above its bound.
        """
        upper_bounds = np.cumsum(weights[:, None] * self._maxima[terms], axis=0)[-1]
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending):
            new_rows, new_scores = self._score(pending[:batch_size], terms, weights)
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            if len(rows) == k:
                can_win_tie = (upper_bounds[pending] == scores[-1]) & (
                    pending * self._block_rows < rows[-1]
                )
                pending = pending[(upper_bounds[pending] > scores[-1]) | can_win_tie]
        return rows, scores

    def _score(
        self, blocks: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> tuple:
        term_block_ids = terms[:, None] * self._maxima.shape[1] + blocks
        starts = self._starts[term_block_ids]
        lengths = self._starts[term_block_ids + 1] - starts
        postings = concat_ranges(starts.ravel(), lengths.ravel())
        products = np.repeat(weights, lengths.sum(axis=1)) * self._weights[postings]
        rows, inverse_indices = np.unique(self._rows[postings], return_inverse=True)
        return rows, np.bincount(inverse_indices, products)
