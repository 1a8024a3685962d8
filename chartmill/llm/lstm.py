"""A small bidirectional LSTM for binary sequence labelling, implemented in NumPy.

Inputs are byte vectors. Both directions are computed together, along the second axis of arrays
shaped (step, direction, sequence, unit). Shorter sequences are padded; padding resets the state.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

EMBEDDING, HIDDEN = 48, 24
TRAINING_CELLS, SCORING_CELLS = 1024, 8192
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.02


class Labeller(NamedTuple):
    """Model weights. Gates are in the order input, forget, output, candidate."""

    embed: np.ndarray
    embed_bias: np.ndarray
    entry: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    readout: np.ndarray
    readout_bias: np.ndarray

    @classmethod
    def untrained(cls, input_size: int, rng: np.random.Generator) -> "Labeller":
        """Initialise a model with small random weights and a forget gate bias of 1."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape)

        weights = (
            *(init_weights(input_size, EMBEDDING), np.zeros(EMBEDDING)),
            *(
                init_weights(2, EMBEDDING, 4 * HIDDEN),
                init_weights(2, HIDDEN, 4 * HIDDEN),
            ),
            np.tile(np.repeat([0, 1, 0, 0], HIDDEN), (2, 1, 1)),
            *(init_weights(EMBEDDING + 2 * HIDDEN, 1).ravel(), np.zeros(1)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def logits(self, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the positive-class logit for each item of each sequence."""
        results = [np.zeros(0)] * len(sequences)
        for batch in _batches(sequences, SCORING_CELLS):
            batch_logits = _forward(
                self, *_pad_sequences([sequences[i] for i in batch])
            ).logits
            for column, seq_index in enumerate(batch):
                results[seq_index] = batch_logits[: len(sequences[seq_index]), column]
        return results


class _ForwardPass(NamedTuple):
    inputs: np.ndarray
    present: np.ndarray
    embedded: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    seen: np.ndarray
    logits: np.ndarray


def fit(
    sequences: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    epochs: int,
    seed: int = 0,
) -> Labeller:
    """Minimise cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    model = Labeller.untrained(sequences[0].shape[1], rng)
    # Features unseen in training would keep their random weights and add noise at inference.
    model.embed[~np.any([seq.any(axis=0) for seq in sequences], axis=0)] = 0
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    batches = list(_batches(sequences, TRAINING_CELLS))
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    for step, batch_index in enumerate(batch_order, 1):
        batch = batches[batch_index]
        grads = compute_gradients(
            model, [sequences[i] for i in batch], [labels[i] for i in batch]
        )
        learning_rate = LEARNING_RATE * (1 - (step - 1) / len(batch_order))
        for weights, grad, m, v in zip(model, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    return model


def compute_gradients(
    model: Labeller, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
) -> Labeller:
    """Compute the weight gradients of the mean cross-entropy using backpropagation through time."""
    padded, mask = _pad_sequences(sequences)
    activations = _forward(model, padded, mask)
    d_logits = (
        (_sigmoid(activations.logits) - _pad_sequences(labels)[0])
        * mask
        / int(mask.sum())
    )
    d_readout_input = d_logits[..., None] * model.readout
    d_embedded, d_forward, d_backward = np.split(
        d_readout_input, [EMBEDDING, EMBEDDING + HIDDEN], axis=-1
    )
    d_states = np.stack([d_forward, d_backward[::-1]], axis=1)

    input_gate, forget_gate, output_gate, candidate = np.split(
        activations.gates, 4, axis=-1
    )
    tanh_cells = np.tanh(activations.cells[1:])
    d_state_d_cell = output_gate * (1 - tanh_cells**2)
    d_gates = np.concatenate(
        [
            candidate * input_gate * (1 - input_gate),
            activations.cells[:-1] * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ],
        axis=-1,
    )
    d_state = d_cell = 0
    for step in reversed(range(len(padded))):
        d_state = d_state + d_states[step]
        d_cell = (d_cell + d_state * d_state_d_cell[step]) * activations.present[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=-1)
        d_state = d_gates[step] @ model.recurrent.mT
        d_cell = d_cell * forget_gate[step]

    d_lstm_input = d_gates @ model.entry.mT
    d_embedded = (d_embedded + d_lstm_input[:, 0] + d_lstm_input[::-1, 1]) * (
        activations.embedded[:, 0] > 0
    )
    return Labeller(
        embed=np.tensordot(activations.inputs, d_embedded, ([0, 1], [0, 1])),
        embed_bias=d_embedded.sum(axis=(0, 1)),
        entry=_reshape_by_direction(activations.embedded).mT
        @ _reshape_by_direction(d_gates),
        recurrent=_reshape_by_direction(activations.states[:-1]).mT
        @ _reshape_by_direction(d_gates),
        gate_bias=d_gates.sum(axis=(0, 2))[:, None],
        readout=np.tensordot(d_logits, activations.seen, 2),
        readout_bias=d_logits.sum()[None],
    )


def _forward(model: Labeller, padded: np.ndarray, mask: np.ndarray) -> _ForwardPass:
    inputs = padded * np.float32(1 / 255)
    projected = np.maximum(np.tensordot(inputs, model.embed, 1) + model.embed_bias, 0)
    embedded, mask = (
        np.stack([x, x[::-1]], axis=1) for x in (projected, mask[..., None])
    )
    gates = embedded @ model.entry + model.gate_bias
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=-1)
    sigmoid_gates = gates[..., : 3 * HIDDEN]
    cells, states = np.zeros(
        (2, len(padded) + 1, 2, padded.shape[1], HIDDEN), gates.dtype
    )
    for step in range(len(padded)):
        gates[step] += states[step] @ model.recurrent
        sigmoid_gates[step], candidate[step] = _sigmoid(sigmoid_gates[step]), np.tanh(
            candidate[step]
        )
        cells[step + 1] = (
            forget_gate[step] * cells[step] + input_gate[step] * candidate[step]
        ) * mask[step]
        states[step + 1] = output_gate[step] * np.tanh(cells[step + 1])
    readout_input = np.concatenate(
        [projected, states[1:, 0], states[:0:-1, 1]], axis=-1
    )
    logits = readout_input @ model.readout + model.readout_bias
    return _ForwardPass(
        inputs, mask, embedded, gates, cells, states, readout_input, logits
    )


def _batches(sequences: Sequence[np.ndarray], max_items: int) -> Iterator[list[int]]:
    """Batch indices of non-empty sequences by length, up to `max_items` items including padding."""
    batch = []
    for length, seq_index in sorted(
        (len(seq), i) for i, seq in enumerate(sequences) if len(seq)
    ):
        if batch and length * (len(batch) + 1) > max_items:
            yield batch
            batch = []
        batch.append(seq_index)
    if batch:
        yield batch


def _pad_sequences(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequences as a zero-padded, time-major batch, with a mask of non-padding items."""
    lengths = np.array([len(seq) for seq in sequences])
    first = sequences[0]
    padded = np.zeros((lengths.max(), len(sequences), *first.shape[1:]), first.dtype)
    for column, sequence in enumerate(sequences):
        padded[: len(sequence), column] = sequence
    return padded, np.arange(len(padded))[:, None] < lengths


def _reshape_by_direction(values: np.ndarray) -> np.ndarray:
    return values.swapaxes(0, 1).reshape(2, -1, values.shape[-1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
