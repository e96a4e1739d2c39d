"""A character-level bidirectional LSTM with a linear-chain CRF output layer, in NumPy.

Based on Lample et al., "Neural architectures for named entity recognition", 2016. Tag 0 is non-PII
text and the other tags are the PII kinds. Arrays have shape (time, feature, window), so one time
step across hundreds of windows is a single small matrix multiplication.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from claimloom.llm.hashing import find_runs
from claimloom.llm.pii.patterns import PII_KINDS, Span
from claimloom.llm.training import Adam

# Sliding windows overlap by two margins; only the predictions for each window's core are kept.
WINDOW_CORE_CHARS = 336
WINDOW_MARGIN_CHARS = 24
WINDOWS_PER_BATCH = 512

EMBEDDING_DIM = 7
HIDDEN_DIM = 12

# ASCII characters use their code point as their ID; all others share one out-of-vocabulary ID.
_VOCAB_SIZE = 129
_NUM_TAGS = 1 + len(PII_KINDS)
_SPACE_ID = ord(" ")
_DIRECTIONS = slice(None), slice(None, None, -1)


class Tagger:
    """BiLSTM-CRF tagger for PII. Weights are random until `fit` is called."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        embedding = rng.normal(0, 1, (EMBEDDING_DIM, _VOCAB_SIZE))
        # Give letters similar initial embeddings, and likewise digits, to generalize to rare ones.
        for in_class in (str.isalpha, str.isdigit):
            char_ids = [
                code
                for code in range(_VOCAB_SIZE)
                if in_class(chr(code) if code < 128 else "é")
            ]
            embedding[:, char_ids] = (
                embedding[:, char_ids[:1]] + 0.05 * embedding[:, char_ids]
            )
        # Rows: input, forget and output gates, cell candidate. Columns: embedding, bias, hidden state.
        kernels = rng.normal(
            0, 0.2, (2, 4 * HIDDEN_DIM, EMBEDDING_DIM + 1 + HIDDEN_DIM)
        )
        kernels[:, HIDDEN_DIM : 2 * HIDDEN_DIM, EMBEDDING_DIM] = np.linspace(
            0, 1.5, HIDDEN_DIM
        )
        projections = rng.normal(0, 0.2, (2, _NUM_TAGS, HIDDEN_DIM))
        weights = (
            embedding,
            kernels,
            projections,
            np.zeros((_NUM_TAGS, 1)),
            2 * np.eye(_NUM_TAGS) - 2,
        )
        self.weights = [array.astype(np.float32) for array in weights]

    def fit(
        self,
        examples: Sequence[tuple[str, Sequence[Span]]],
        steps: int = 300,
        batch_size: int = 64,
    ) -> "Tagger":
        """Train on short texts by maximizing the CRF likelihood of their labelled spans."""
        max_length = max(1, *(len(text) for text, _ in examples))
        char_ids = np.full((max_length, len(examples)), _SPACE_ID, np.uint8)
        tags = np.zeros_like(char_ids)
        for column, (text, spans) in enumerate(examples):
            char_ids[: len(text), column] = _encode_chars(text)
            for kind, start, end in spans:
                tags[start:end, column] = 1 + PII_KINDS.index(kind)
        rng = np.random.default_rng(0)
        optimizer = Adam(self.weights)
        for step in range(steps):
            batch_indices = rng.integers(len(examples), size=batch_size)
            gradients = self.gradients(
                char_ids[:, batch_indices], tags[:, batch_indices]
            )
            norm = np.sqrt(sum(np.vdot(grad, grad) for grad in gradients))
            clipped = [grad / max(1, norm / 10) for grad in gradients]
            optimizer.step(clipped, 0.04 * min(1, 2 * (1 - step / steps)))
        return self

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict PII spans over the full length of each text.

        All windows are decoded, and each character takes its tag from the window with the most
        context around it. Consecutive tagged characters are merged into one span, even across
        window boundaries, and its kind is chosen by majority vote.
        """
        window_counts = [-(-len(text) // WINDOW_CORE_CHARS) for text in texts]
        window_offsets = np.cumsum([0, *window_counts])
        # Pad each text to a whole number of cores, with a margin of spaces on both sides.
        buffer = np.full(
            window_offsets[-1] * WINDOW_CORE_CHARS
            + (len(texts) + 1) * WINDOW_MARGIN_CHARS,
            _SPACE_ID,
            np.uint8,
        )
        for text_number, (text, first_window) in enumerate(
            zip(texts, window_offsets), start=1
        ):
            start = first_window * WINDOW_CORE_CHARS + text_number * WINDOW_MARGIN_CHARS
            buffer[start : start + len(text)] = _encode_chars(text)
        starts = (
            np.arange(window_offsets[-1]) * WINDOW_CORE_CHARS
            + np.repeat(np.arange(len(texts)), window_counts) * WINDOW_MARGIN_CHARS
        )
        core_tags = np.zeros((len(starts), WINDOW_CORE_CHARS), np.uint8)
        for batch_start in range(0, len(starts), WINDOWS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            windows = buffer.take(
                np.arange(WINDOW_CORE_CHARS + 2 * WINDOW_MARGIN_CHARS)[:, None]
                + starts[batch_slice]
            )
            core_tags[batch_slice] = self.decode(self.emissions(windows))[
                WINDOW_MARGIN_CHARS:-WINDOW_MARGIN_CHARS
            ].T

        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for spans, text, first_window, window_count in zip(
            spans_by_text, texts, window_offsets, window_counts
        ):
            tags = core_tags[first_window : first_window + window_count].ravel()[
                : len(text)
            ]
            if tags.any():
                for start, end in np.transpose(find_runs(tags > 0)).tolist():
                    spans.append(
                        Span(
                            PII_KINDS[np.bincount(tags[start:end]).argmax() - 1],
                            start,
                            end,
                        )
                    )
        return spans_by_text

    def emissions(self, char_ids: np.ndarray, caches: list | None = None) -> np.ndarray:
        """Compute the emission score of every tag at every character.

        If `caches` is given, each direction's activations are appended to it for backpropagation.
        """
        embedding, kernels, projections, bias, _ = self.weights
        scores = np.empty((len(char_ids), _NUM_TAGS, char_ids.shape[1]), bias.dtype)
        scores[:] = bias
        for direction, kernel, projection in zip(_DIRECTIONS, kernels, projections):
            activations = _lstm_forward(embedding, kernel, char_ids[direction])
            if caches is not None:
                caches.append(activations := list(activations))
            for score, (*_, hidden_state) in zip(scores[direction], activations):
                score += projection @ hidden_state
        return scores

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Return each window's best tag sequence by Viterbi decoding, with shape (time, window)."""
        transitions = self.weights[-1]
        tags = np.zeros((len(scores), scores.shape[2]), np.uint8)
        candidate_windows = np.flatnonzero(_may_contain_span(scores, transitions))
        if len(candidate_windows):
            best_scores = scores[:, :, candidate_windows]
            for previous, current in zip(best_scores, best_scores[1:]):
                current += (previous[:, None] + transitions[:, :, None]).max(axis=0)
            path = [best_scores[-1].argmax(axis=0)]
            for current in best_scores[-2::-1]:
                path.append((current + transitions[:, path[-1]]).argmax(axis=0))
            tags[:, candidate_windows] = path[::-1]
        return tags

    def gradients(self, char_ids: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean negative log-likelihood for each array in `weights`."""
        embedding, kernels, projections, _, transitions = self.weights
        caches: list = []
        marginals, expected_transitions = _compute_crf_marginals(
            self.emissions(char_ids, caches), transitions
        )
        one_hot_tags = np.eye(_NUM_TAGS)[tags].transpose(0, 2, 1)
        observed_transitions = np.tensordot(
            one_hot_tags[:-1], one_hot_tags[1:], ([0, 2], [0, 2])
        )
        grad_scores = ((marginals - one_hot_tags) / tags.shape[1]).astype(
            embedding.dtype
        )

        grad_embedding = np.zeros_like(embedding)
        grad_kernels = []
        grad_projections = []
        for direction, kernel, projection, cache in zip(
            _DIRECTIONS, kernels, projections, caches
        ):
            inputs, *activations, hidden_states = map(np.array, zip(*cache))
            grad_gates = _lstm_backward(
                kernel, projection.T @ grad_scores[direction], *activations
            )
            grad_projections.append(
                np.tensordot(grad_scores[direction], hidden_states, ([0, 2], [0, 2]))
            )
            grad_kernels.append((grad_gates @ inputs.transpose(0, 2, 1)).sum(axis=0))
            grad_chars = (kernel[:, :EMBEDDING_DIM].T @ grad_gates).transpose(1, 0, 2)
            for row, grad in zip(grad_embedding, grad_chars):
                row += np.bincount(
                    char_ids[direction].ravel(), grad.ravel(), _VOCAB_SIZE
                )
        grad_bias = grad_scores.sum(axis=(0, 2))[:, None]
        grad_transitions = (expected_transitions - observed_transitions) / tags.shape[1]
        return [
            grad_embedding,
            np.array(grad_kernels),
            np.array(grad_projections),
            grad_bias,
            grad_transitions,
        ]


def _encode_chars(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), _VOCAB_SIZE - 1)


def _lstm_forward(
    embedding: np.ndarray, kernel: np.ndarray, char_ids: np.ndarray
) -> Iterator[tuple]:
    """Yield (inputs, gates, previous cell state, tanh of cell state, hidden state) per time step."""
    ones = np.ones((1, char_ids.shape[1]), kernel.dtype)
    hidden_state = cell_state = np.zeros((HIDDEN_DIM, char_ids.shape[1]), kernel.dtype)
    for step_ids in char_ids:
        inputs = np.concatenate([embedding.take(step_ids, axis=1), ones, hidden_state])
        gates = kernel @ inputs
        # One tanh call covers all four activations, since a sigmoid is a shifted and scaled tanh.
        np.tanh(gates, out=gates)
        sigmoid_gates = gates[: 3 * HIDDEN_DIM]
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        input_gate, forget_gate, output_gate, candidate = gates.reshape(
            4, HIDDEN_DIM, -1
        )
        prev_cell_state = cell_state
        cell_state = forget_gate * cell_state
        cell_state += input_gate * candidate
        cell_tanh = np.tanh(cell_state)
        hidden_state = output_gate * cell_tanh
        yield inputs, gates, prev_cell_state, cell_tanh, hidden_state


def _lstm_backward(
    kernel: np.ndarray,
    grad_outputs: np.ndarray,
    gates: np.ndarray,
    prev_cell_states: np.ndarray,
    cell_tanh: np.ndarray,
) -> np.ndarray:
    """Backpropagate through time and return the gradients of each step's gate pre-activations."""
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    local_grads = [
        2 * input_gate * (1 - input_gate) * candidate,
        2 * forget_gate * (1 - forget_gate) * prev_cell_states,
        2 * output_gate * (1 - output_gate) * cell_tanh,
        (1 - candidate * candidate) * input_gate,
    ]
    grad_gates = np.concatenate(local_grads, axis=1)
    dhidden_dcell = output_gate * (1 - cell_tanh * cell_tanh)
    recurrent_kernel = kernel[:, -HIDDEN_DIM:].T.copy()
    grad_hidden = grad_cell = 0
    for step in reversed(range(len(gates))):
        grad_hidden = grad_hidden + grad_outputs[step]
        grad_cell = grad_cell + grad_hidden * dhidden_dcell[step]
        grad_gates[step] *= np.concatenate(
            [grad_cell, grad_cell, grad_hidden, grad_cell]
        )
        grad_hidden = recurrent_kernel @ grad_gates[step]
        grad_cell = grad_cell * forget_gate[step]
    return grad_gates


def _compute_crf_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute tag marginals and expected transition counts with the forward-backward algorithm."""
    emission_potentials = np.exp(
        (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    )
    transition_potentials = np.exp(transitions.astype(np.float64))
    forward = np.empty_like(emission_potentials)
    backward = np.ones_like(emission_potentials)
    message = 1
    for step in range(len(emission_potentials)):
        emission_potentials[step] /= (message * emission_potentials[step]).sum(axis=0)
        forward[step] = message * emission_potentials[step]
        message = transition_potentials.T @ forward[step]
    for step in range(len(emission_potentials) - 1, 0, -1):
        backward[step - 1] = transition_potentials @ (
            emission_potentials[step] * backward[step]
        )
    pair_weights = np.tensordot(
        forward[:-1], (emission_potentials * backward)[1:], ([0, 2], [0, 2])
    )
    return forward * backward, transition_potentials * pair_weights


def _may_contain_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return False for each window where an upper bound shows no span can outscore non-PII tags."""
    relative_transitions = transitions - transitions[0, 0]
    max_entry = relative_transitions[0, 1:].max()
    max_continue = relative_transitions[1:, 1:].max()
    max_exit = relative_transitions[1:, 0].max()
    score_margins = scores[:, 1:].max(axis=1) - scores[:, 0]
    for previous, current in zip(score_margins, score_margins[1:]):
        current += np.maximum(previous + max_continue, max_entry)
    return (score_margins.max(axis=0) + max_exit > 0) | (score_margins[-1] > 0)
