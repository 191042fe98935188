"""Viterbi decoding of label sequences with a fixed penalty for switching labels."""

import numpy as np

LANE_STEPS = 64


def viterbi_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start step and label of each span on the best paths, in order.

    ``scores`` has a row per label and a column per step. Independent sequences are concatenated and
    delimited by ``offsets``. Ties prefer keeping the current label, then the lowest label.
    """
    begins = offsets[:-1][np.diff(offsets) > 0]
    ends = offsets[1:][np.diff(offsets) > 0]
    switch_scores = np.full(scores.shape[1], -penalty, scores.dtype)
    switch_scores[begins] = 0
    relative_scores = _viterbi_forward(scores, switch_scores)

    # Mark each (label, step) whose best path starts there or has just switched labels.
    is_span_start = np.ones(scores.shape, bool)
    is_span_start[:, 1:] = relative_scores[:, :-1] < switch_scores[1:]
    is_span_start[:, begins] = True
    flat_starts = np.flatnonzero(is_span_start)

    start_labels = np.full(scores.shape[1], -1)
    while len(ends):
        labels = relative_scores[:, ends - 1].argmax(axis=0)
        row_offsets = labels * scores.shape[1]
        starts = (
            flat_starts[np.searchsorted(flat_starts, row_offsets + ends) - 1]
            - row_offsets
        )
        start_labels[starts] = labels
        begins, ends = begins[starts > begins], starts[starts > begins]
    starts = np.flatnonzero(start_labels >= 0)
    return starts, start_labels[starts]


def _viterbi_forward(scores: np.ndarray, switch_scores: np.ndarray) -> np.ndarray:
    """Return the best path score for each label and step, relative to the best at that step.

    Steps are split into lanes that are processed in lockstep. Each lane starts from an estimated
    state and is recomputed until that matches the previous lane's final state. The initial state's
    influence fades quickly, so this converges in a few passes to the result of a sequential pass.
    """
    n_labels, n_steps = scores.shape
    padding = -n_steps % LANE_STEPS
    lane_scores = np.pad(scores, ((0, 0), (0, padding))).reshape(
        n_labels, -1, LANE_STEPS
    )
    lane_scores = np.ascontiguousarray(lane_scores.transpose(2, 0, 1))
    switch_scores = np.pad(switch_scores, (0, padding)).reshape(-1, LANE_STEPS).T
    relative_scores = np.empty_like(lane_scores)
    init_states = np.zeros_like(lane_scores[0])
    lanes = np.arange(lane_scores.shape[2])
    while len(lanes):
        state = init_states[:, lanes]
        states = lane_scores.take(lanes, axis=2)
        for step_scores, switch_score in zip(states, switch_scores.take(lanes, axis=1)):
            step_scores += np.maximum(state, switch_score)
            step_scores -= step_scores.max(axis=0)
            state = step_scores
        relative_scores[:, :, lanes] = states
        lanes = 1 + np.flatnonzero(
            (relative_scores[-1, :, :-1] != init_states[:, 1:]).any(axis=0)
        )
        init_states[:, lanes] = relative_scores[-1][:, lanes - 1]
    return relative_scores.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_steps]
