"""A BiLSTM-CRF sequence tagger in NumPy.

Arrays are laid out as (timestep, direction, feature, window), so one matrix multiplication per timestep advances
both directions for a whole batch of windows. The gates use the softsign activation, at a quarter of the cost of tanh.
Tag 0 is the outside tag, for symbols that are not in any span.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tramlake.llm.optimiser import Adam


def _softsign(values: np.ndarray, out: np.ndarray) -> None:
    np.abs(values, out=out)
    out += 1
    np.divide(values, out, out=out)


def _softsign_derivative(activation: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activation)) ** 2


class _LSTMStep(NamedTuple):
    """LSTM state at one timestep. ``gates`` stacks the cell candidate and the input, forget and output gates."""

    inputs: np.ndarray
    gates: np.ndarray
    cell_before: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


class Tagger(NamedTuple):
    """BiLSTM-CRF model parameters.

    ``cells`` maps a symbol's embedding, a bias input and the previous hidden state to the gates of each direction.
    """

    embeddings: np.ndarray
    cells: np.ndarray
    readout: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray

    def _steps(self, symbols: np.ndarray) -> Iterator[_LSTMStep]:
        """Yield the LSTM state per timestep. Each step overwrites the same buffers to keep them in the CPU cache."""
        embed_dim = len(self.embeddings)
        hidden_size = self.readout.shape[2]
        batch_size = symbols.shape[1]
        inputs = np.ones((2, embed_dim + 1 + hidden_size, batch_size), self.cells.dtype)
        preactivations, gates = np.empty(
            (2, 2, 4, hidden_size, batch_size), self.cells.dtype
        )
        cell, prev_cell, cell_activation, hidden = np.zeros(
            (4, 2, hidden_size, batch_size), self.cells.dtype
        )
        candidate, input_gate, forget_gate, output_gate = gates.swapaxes(0, 1)
        for pair in zip(symbols, symbols[::-1]):
            for direction, symbol in enumerate(pair):
                self.embeddings.take(
                    symbol, axis=1, out=inputs[direction, :embed_dim], mode="clip"
                )
            inputs[:, embed_dim + 1 :] = hidden
            np.matmul(
                self.cells,
                inputs,
                out=preactivations.reshape(2, 4 * hidden_size, batch_size),
            )
            _softsign(preactivations, out=gates)
            gates[:, 1:] += 1
            gates[:, 1:] *= 0.5
            cell, prev_cell = prev_cell, cell
            np.multiply(forget_gate, prev_cell, out=cell)
            cell += np.multiply(input_gate, candidate, out=cell_activation)
            _softsign(cell, out=cell_activation)
            np.multiply(output_gate, cell_activation, out=hidden)
            yield _LSTMStep(inputs, gates, prev_cell, cell_activation, hidden)

    def _emissions(
        self, steps: Iterable[_LSTMStep], shape: tuple[int, int]
    ) -> np.ndarray:
        scores = np.empty((shape[0], len(self.tag_bias), shape[1]), self.cells.dtype)
        scores[:] = self.tag_bias[:, None]
        for t, step in enumerate(steps):
            forward, backward = self.readout @ step.hidden
            scores[t] += forward
            scores[-1 - t] += backward
        return scores

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag at each timestep, for ``symbols`` of shape (timestep, window)."""
        return self._emissions(self._steps(symbols), symbols.shape)

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each window, using Viterbi decoding."""
        scores = emissions.copy()
        has_span = np.zeros(scores.shape[2], bool)
        for previous, current in zip(scores, scores[1:]):
            path_scores = previous[:, None] + self.transitions[:, :, None]
            best_incoming = path_scores.max(axis=0)
            has_span |= best_incoming[0] > path_scores[0, 0]
            current += best_incoming
        # Skip backtracking for windows whose best path never leaves the outside tag, since they have no spans.
        span_windows = np.flatnonzero(has_span | (scores[-1].argmax(axis=0) > 0))
        tags = np.zeros((len(scores), scores.shape[2]), np.uint8)
        transition_scores = 0
        for t in reversed(range(len(scores) if len(span_windows) else 0)):
            tags[t, span_windows] = tag = (
                scores[t][:, span_windows] + transition_scores
            ).argmax(axis=0)
            transition_scores = self.transitions[:, tag]
        return tags

    def _crf_gradients(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return expected minus observed tag and transition counts, using the forward-backward algorithm."""
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_trans = np.exp(self.transitions)
        forward = exp_emissions.copy()
        backward = exp_emissions.copy()
        for t in range(1, len(tags)):
            forward[t] *= exp_trans.T @ forward[t - 1]
            forward[t] /= forward[t].sum(axis=0)
            backward[-1 - t] *= exp_trans @ backward[-t]
            backward[-1 - t] /= backward[-1 - t].sum(axis=0)
        joint = forward.copy()
        joint[:-1] *= exp_trans @ backward[1:]
        normaliser = joint.sum(axis=1, keepdims=True)
        one_hot = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(
            exp_trans.dtype
        )
        expected = exp_trans * ((forward / normaliser)[:-1] @ backward[1:].mT).sum(
            axis=0
        )
        return joint / normaliser - one_hot, expected - (
            one_hot[:-1] @ one_hot[1:].mT
        ).sum(axis=0)

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Return each field's gradient of the negative log-likelihood of ``tags``, by backpropagation through time."""
        steps = [_LSTMStep(*map(np.copy, step)) for step in self._steps(symbols)]
        grad_emissions, grad_transitions = self._crf_gradients(
            self._emissions(steps, symbols.shape), tags
        )
        grad_scores = np.stack([grad_emissions, grad_emissions[::-1]], axis=1)
        inputs, gates, prev_cell, cell_activation, hidden = map(np.stack, zip(*steps))
        candidate, input_gate, forget_gate, output_gate = gates.transpose(2, 0, 1, 3, 4)

        grad_hidden = self.readout.mT @ grad_scores
        dh_dc = output_gate * _softsign_derivative(cell_activation)
        grad_gates = np.stack(
            [input_gate, candidate, prev_cell, cell_activation], axis=2
        )
        grad_gates[:, :, 0] *= _softsign_derivative(candidate)
        grad_gates[:, :, 1:] *= _softsign_derivative(2 * gates[:, :, 1:] - 1) / 2
        grad_preact = grad_gates.reshape(len(steps), 2, -1, symbols.shape[1])
        embed_dim = len(self.embeddings)
        grad_cell = grad_recurrent = 0
        for t in reversed(range(len(steps))):
            grad_state = grad_hidden[t] + grad_recurrent
            grad_cell = grad_cell + grad_state * dh_dc[t]
            grad_gates[t, :, :3] *= grad_cell[:, None]
            grad_gates[t, :, 3] *= grad_state
            grad_recurrent = self.cells.mT[:, embed_dim + 1 :] @ grad_preact[t]
            grad_cell = grad_cell * forget_gate[t]

        grad_inputs = self.cells.mT[:, :embed_dim] @ grad_preact
        grad_symbols = (
            (grad_inputs[:, 0] + grad_inputs[::-1, 1])
            .swapaxes(0, 1)
            .reshape(embed_dim, -1)
        )
        grad_embed = np.stack(
            [
                np.bincount(symbols.ravel(), row, self.embeddings.shape[1])
                for row in grad_symbols
            ]
        )
        grad_weights = (grad_preact @ inputs.mT).sum(axis=0)
        grad_readout = (grad_scores @ hidden.mT).sum(axis=0)
        return [
            grad_embed,
            grad_weights,
            grad_readout,
            grad_emissions.sum(axis=(0, 2)),
            grad_transitions,
        ]


def init_tagger(
    num_symbols: int,
    num_tags: int,
    embed_dim: int,
    hidden_size: int,
    rng: np.random.Generator,
) -> Tagger:
    """Initialise a tagger with a positive forget gate bias and a bias towards the outside tag."""
    cells = rng.normal(
        0,
        (embed_dim + hidden_size) ** -0.5,
        (2, 4 * hidden_size, embed_dim + 1 + hidden_size),
    )
    cells[:, 2 * hidden_size : 3 * hidden_size, embed_dim] = 1.5
    embeddings = rng.normal(0, 0.5, (embed_dim, num_symbols))
    readout = rng.normal(0, 0.3, (2, num_tags, hidden_size))
    parameters = (
        embeddings,
        cells,
        readout,
        np.eye(num_tags)[0],
        2 * np.eye(num_tags) - 2,
    )
    return Tagger(*(param.astype(np.float32) for param in parameters))


def train(
    tagger: Tagger, batches: Iterator[tuple[np.ndarray, np.ndarray]], steps: int
) -> Tagger:
    """Train ``tagger`` in place on ``steps`` batches of ``(symbols, tags)``, with gradient norm clipping."""
    optimiser = Adam(tagger, rate=0.03, steps=steps)
    for _ in range(steps):
        gradients = tagger.gradients(*next(batches))
        norm = max(
            1.0, sum(float((gradient**2).sum()) for gradient in gradients) ** 0.5
        )
        optimiser.step([gradient / norm for gradient in gradients])
    return tagger
