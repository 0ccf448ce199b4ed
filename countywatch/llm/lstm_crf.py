"""A bidirectional LSTM with a linear-chain CRF layer and backpropagation, implemented in NumPy.

Arrays are time-major with the batch axis last, so each step operates on long contiguous rows. Tags
use the BIO scheme: 0 is "outside", and ``2k + 1`` and ``2k + 2`` begin and continue a span of
entity type ``k``. See Lample et al., "Neural architectures for named entity recognition",
NAACL 2016.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

INVALID_TRANSITION_SCORE = -1e4


class BiLstmCrf(NamedTuple):
    """BiLSTM-CRF weights. The first axis of ``cells`` and ``outputs`` is the LSTM direction."""

    embedding: np.ndarray
    cells: np.ndarray
    outputs: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(
        cls,
        vocab_size: int,
        n_entity_types: int,
        embedding_dim: int,
        hidden_size: int,
        seed: int,
    ) -> BiLstmCrf:
        """Create a model with random weights.

        The rows of each cell are ordered as input gate, forget gate, output gate and cell update.
        """
        normal = np.random.default_rng(seed).normal
        n_tags = 2 * n_entity_types + 1
        cells = normal(
            0,
            (hidden_size + embedding_dim) ** -0.5,
            (2, 4 * hidden_size, hidden_size + embedding_dim + 1),
        )
        cells[:, hidden_size : 2 * hidden_size, -1] = 1
        weights = (
            normal(0, 0.5, (embedding_dim, vocab_size)),
            cells,
            normal(0, 0.1, (2, n_tags, hidden_size)),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @property
    def moves(self) -> np.ndarray:
        """Transition scores, masked so that an inside tag can only continue a span of its type."""
        prev_tag, next_tag = np.indices(self.transitions.shape)
        is_invalid = (
            (next_tag > 0)
            & (next_tag % 2 == 0)
            & (prev_tag != next_tag)
            & (prev_tag != next_tag - 1)
        )
        return np.where(
            is_invalid,
            self.transitions.dtype.type(INVALID_TRANSITION_SCORE),
            self.transitions,
        )

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return emission scores with shape (time, tag, window).

        If ``cache`` is given, each step's activations are appended to it for backpropagation.
        """
        seq_len, batch_size = symbols.shape
        _, n_tags, hidden_size = self.outputs.shape
        inputs = np.ones((2, self.cells.shape[2], batch_size), self.cells.dtype)
        hidden_state = inputs[:, :hidden_size]
        hidden_state[:] = 0
        cell_state = np.zeros_like(hidden_state)
        gates = np.empty((2, 4 * hidden_size, batch_size), inputs.dtype)
        input_gate, forget_gate, output_gate, cell_update = np.split(gates, 4, axis=1)
        sigmoid_gates = gates[:, : 3 * hidden_size]
        scores = np.zeros((seq_len, n_tags, batch_size), inputs.dtype)
        for step in range(seq_len):
            self.embedding.take(
                symbols[step], axis=1, out=inputs[0, hidden_size:-1], mode="clip"
            )
            self.embedding.take(
                symbols[~step], axis=1, out=inputs[1, hidden_size:-1], mode="clip"
            )
            # One tanh call computes all four activations, since (tanh(x) + 1) / 2 is a sigmoid.
            np.tanh(np.matmul(self.cells, inputs, out=gates), out=gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            step_inputs = (
                (inputs.copy(), cell_state.copy()) if cache is not None else ()
            )
            cell_state *= forget_gate
            cell_state += input_gate * cell_update
            np.multiply(np.tanh(cell_state), output_gate, out=hidden_state)
            forward, backward = self.outputs @ hidden_state
            scores[step] += forward
            scores[~step] += backward
            if cache is not None:
                cache.append((*step_inputs, gates.copy(), np.tanh(cell_state)))
        return scores

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Return the Viterbi tags with shape (time, window). Paths start and end at "outside"."""
        tags = np.zeros((len(scores), scores.shape[2]), np.uint8)
        candidate_windows = np.flatnonzero(self._best_gain(scores) > 0)
        if not len(candidate_windows):
            return tags
        transitions = self.moves
        path_scores = scores[:, :, candidate_windows].copy()
        path_scores[0] += transitions[0, :, None]
        for step in range(1, len(path_scores)):
            path_scores[step] += (
                path_scores[step - 1][:, None] + transitions[:, :, None]
            ).max(axis=0)
        best_tags = np.zeros(len(candidate_windows), np.int64)
        for step in reversed(range(len(path_scores))):
            tags[step, candidate_windows] = best_tags = (
                path_scores[step] + transitions[:, best_tags]
            ).argmax(axis=0)
        return tags

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, BiLstmCrf]:
        """Return the negative log-likelihood of ``tags``, summed over windows, and its gradient."""
        cache: list = []
        loss, d_scores, d_transitions = self._crf_gradients(
            self.emissions(symbols, cache), tags
        )
        hidden_size = self.outputs.shape[2]
        inputs, prev_cell_state, gates, tanh_cell = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, cell_update = np.split(gates, 4, axis=2)
        d_emissions = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hidden_states = self.outputs.swapaxes(1, 2) @ d_emissions

        d_gates = np.stack(
            [
                cell_update,
                prev_cell_state,
                tanh_cell,
                input_gate * (1 - cell_update**2),
            ],
            axis=2,
        )
        for gate_index, gate in enumerate((input_gate, forget_gate, output_gate)):
            d_gates[:, :, gate_index] *= 2 * gate * (1 - gate)
        d_hidden_d_cell = output_gate * (1 - tanh_cell**2)
        d_inputs = np.empty_like(inputs)
        d_hidden = 0
        d_cell = 0
        for step in reversed(range(len(symbols))):
            d_hidden = d_hidden + d_hidden_states[step]
            d_cell = d_cell + d_hidden * d_hidden_d_cell[step]
            d_gates[step] *= np.stack([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_inputs[step] = self.cells.swapaxes(1, 2) @ d_gates[step].reshape(
                gates.shape[1:]
            )
            d_hidden = d_inputs[step, :, :hidden_size]
            d_cell = d_cell * forget_gate[step]

        d_embedded = d_inputs[:, 0, hidden_size:-1] + d_inputs[::-1, 1, hidden_size:-1]
        d_embedding = [
            np.bincount(symbols.ravel(), d_feature.ravel(), self.embedding.shape[1])
            for d_feature in d_embedded.swapaxes(0, 1)
        ]
        return loss, BiLstmCrf(
            np.stack(d_embedding),
            (d_gates.reshape(gates.shape) @ inputs.swapaxes(2, 3)).sum(axis=0),
            (d_emissions @ (output_gate * tanh_cell).swapaxes(2, 3)).sum(axis=0),
            d_transitions,
        )

    def _crf_gradients(self, scores: np.ndarray, tags: np.ndarray) -> tuple:
        """Compute the CRF loss and gradients with the scaled forward-backward algorithm.

        The gradients are the expected counts minus the observed counts.
        """
        exp_transitions = np.exp(self.moves.astype(float))
        shifted_scores = scores - scores.max(1, keepdims=True)
        potentials = np.exp(shifted_scores.astype(float))
        outside_padding = np.zeros_like(potentials[:1])
        outside_padding[:, 0] = 1
        potentials = np.concatenate([outside_padding, potentials, outside_padding])
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        scales = np.ones_like(potentials[:, :1])
        for step in range(1, len(potentials)):
            forward[step] *= exp_transitions.T @ forward[step - 1]
            scales[step] = forward[step].sum(axis=0)
            forward[step] /= scales[step]
        potentials /= scales
        for step in range(len(potentials) - 1, 0, -1):
            backward[step - 1] = exp_transitions @ (potentials[step] * backward[step])
        expected = exp_transitions * (
            forward[:-1] @ (potentials * backward)[1:].swapaxes(1, 2)
        ).sum(axis=0)

        gold_path = np.pad(tags, ((1, 1), (0, 0))).astype(np.int64)
        observed = np.bincount(
            (gold_path[:-1] * len(exp_transitions) + gold_path[1:]).ravel(),
            minlength=exp_transitions.size,
        )
        observed = observed.reshape(exp_transitions.shape)
        one_hot_tags = tags[:, None] == np.arange(len(exp_transitions))[:, None]
        loss = (
            np.log(scales).sum()
            - shifted_scores[one_hot_tags].sum()
            - (observed * self.moves).sum()
        )
        return (
            loss,
            ((forward * backward)[1:-1] - one_hot_tags).astype(scores.dtype),
            expected - observed,
        )

    def _best_gain(self, scores: np.ndarray) -> np.ndarray:
        """Return the maximum score gain of any one span per window, allowing for adjacent spans.

        If the gain is not positive, no path beats the all-outside path and Viterbi can be skipped.
        """
        transitions = (self.moves - self.transitions[0, 0])[:, :, None]
        begin_tags = np.arange(1, len(transitions), 2)
        inside_tags = np.arange(2, len(transitions), 2)
        exit_gain = np.maximum(
            transitions[:, 0],
            (transitions[:, begin_tags] - transitions[0, begin_tags]).max(axis=1),
        )
        begin_gain = scores[:, 1::2] - scores[:, :1] + transitions[0, begin_tags]
        inside_gain = scores[:, 2::2] - scores[:, :1]
        inside_gain[0] = -np.inf
        entry_gain = begin_gain + transitions[begin_tags, inside_tags]
        self_transition = transitions[inside_tags, inside_tags]
        for step in range(1, len(scores)):
            inside_gain[step] += np.maximum(
                entry_gain[step - 1], inside_gain[step - 1] + self_transition
            )
        span_gains = (
            begin_gain.max(axis=0) + exit_gain[begin_tags],
            inside_gain.max(axis=0) + exit_gain[inside_tags],
        )
        return np.maximum(*span_gains).max(axis=0)


def fit(
    model: BiLstmCrf,
    symbols: np.ndarray,
    tags: np.ndarray,
    n_steps: int,
    batch_size: int,
    seed: int,
) -> BiLstmCrf:
    """Train on random mini-batches with Adam, gradient clipping and learning rate decay to zero."""
    rng = np.random.default_rng(seed)
    model = BiLstmCrf(*(weights.copy() for weights in model))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(symbols.shape[1], size=batch_size)
        _, grads = model.gradients(symbols[:, batch_indices], tags[:, batch_indices])
        norm = max(np.sqrt(sum(np.square(grad).sum() for grad in grads)), batch_size)
        learning_rate = (
            0.04
            * min(1, 2 - 2 * step / n_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * (np.square(grad / norm) - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model
