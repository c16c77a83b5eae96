"""Smith-Waterman local alignment of word sequences."""

import numpy as np

MATCH_SCORE = 2
MISMATCH_PENALTY = 1
GAP_PENALTY = 1


def local_alignment(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in ``passage``.

    Ties resolve to the alignment that ends earliest in ``query``, then to the shortest.
    """
    score, query_end, end = _find_best_alignment_end(query, passage)
    _, _, length = _find_best_alignment_end(
        query[:query_end][::-1], passage[:end][::-1]
    )
    return score, end - length, end


def _find_best_alignment_end(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Fill the score matrix row by row, using a running maximum to score horizontal gaps."""
    gap_penalties = np.arange(len(passage) + 1) * GAP_PENALTY
    row = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for query_end, word in enumerate(query, 1):
        diagonal_scores = row[:-1] + np.where(
            passage == word, MATCH_SCORE, -MISMATCH_PENALTY
        )
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] - GAP_PENALTY), 0)
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), query_end, passage_end)
    return best
