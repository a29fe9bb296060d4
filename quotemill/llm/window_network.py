"""A small neural network that predicts a token from its left and right context.

The context embeddings are concatenated and passed through one tanh layer. The softmax is factored
into a frequency class and a token within that class (Goodman, 2001), so exact probabilities
require a few hundred logits instead of one per vocabulary token.
"""

from collections.abc import Generator, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import numpy as np

from quotemill.llm.batches import offsets_to_segment_ids

# These sizes keep each step's operands in the CPU cache. They do not affect the model.
_BLOCK_ROWS = 416
_SCORING_BATCH_ROWS = 5 * _BLOCK_ROWS
_CHUNK_TOKENS = 1024
# Logits up to this magnitude can be exponentiated in float32 without subtracting the maximum.
_MAX_SAFE_LOGIT = 40


class Weights(NamedTuple):
    """Views into one flat parameter vector. The last embedding is for the padding token.

    Each output layer has one column per label, with the bias in the last row. `classes` is one
    such layer, and `tokens` is the flat buffer behind `token_layers`, which has one per class.
    """

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    classes: np.ndarray
    tokens: np.ndarray
    token_layers: list[np.ndarray]


class _SoftmaxResult(NamedTuple):
    """Softmax output for a batch. `odds` holds the flattened, unnormalized probabilities; `totals`,
    `cells` and `logits` hold each example's normalizer, flat target index and target logit.
    """

    odds: np.ndarray
    totals: np.ndarray
    cells: np.ndarray
    logits: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        # Clamp so that rounding error cannot push a probability above one.
        return np.minimum(self.logits - np.log(self.totals), 0)

    def to_errors(self) -> np.ndarray:
        """Convert `odds` in place to unscaled logit gradients; return per-example scale factors."""
        self.odds[self.cells] -= self.totals
        return 1 / self.totals[:, None]


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Token ids must be ranks in descending order of frequency."""

    n_tokens: int
    reach: int = 2
    n_embedding: int = 16
    n_hidden: int = 32
    max_classes: int = 64

    @cached_property
    def class_edges(self) -> np.ndarray:
        """Class boundaries, which put frequent tokens in small classes and rare ones in large ones."""
        edges = np.ceil(self.n_tokens * np.linspace(0, 1, self.max_classes + 1) ** 2)
        return np.array(sorted(set(edges.astype(int))))

    @property
    def n_weights(self) -> int:
        return sum(int(np.prod(shape)) for shape in self._shapes())

    def views(self, flat: np.ndarray) -> Weights:
        shapes, n_rows = self._shapes(), self.n_hidden + 1
        parts = np.split(flat, np.cumsum([np.prod(shape) for shape in shapes])[:-1])
        layers = np.split(parts[-1], n_rows * self.class_edges[1:-1])
        return Weights(
            *map(np.reshape, parts, shapes),
            [layer.reshape(n_rows, -1) for layer in layers],
        )

    def initial_weights(self, counts: np.ndarray) -> np.ndarray:
        """Return initial weights that predict the unigram distribution given by `counts`."""
        rng = np.random.default_rng(0)
        flat = np.zeros(self.n_weights, np.float32)
        weights = self.views(flat)
        weights.embeddings[:] = rng.normal(0, 0.1, weights.embeddings.shape)
        weights.hidden[:] = rng.normal(
            0, len(weights.hidden) ** -0.5, weights.hidden.shape
        )
        unigram_probs = counts / counts.sum()
        for layer, token_probs in zip(
            weights.token_layers, np.split(unigram_probs, self.class_edges[1:-1])
        ):
            layer[-1] = np.log(token_probs)
        weights.classes[-1] = np.log(
            np.add.reduceat(unigram_probs, self.class_edges[:-1])
        )
        return flat

    def spaced(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad both sides of each text; return the padded stream and the original ids' positions."""
        positions = np.arange(len(ids)) + self.reach * (
            offsets_to_segment_ids(offsets) + 1
        )
        stream = np.full(len(ids) + self.reach * len(offsets), self.n_tokens, np.int32)
        stream[positions] = ids
        return stream, positions

    def log_probabilities(
        self, weights: Weights, stream: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return log P(token | context) at each of the `positions` in a stream padded by `spaced`."""
        result = np.zeros(len(positions))
        order = self._class_order(stream, positions)
        for batch in _block_slices(len(positions), _SCORING_BATCH_ROWS):
            batch_positions = positions.take(order[batch])
            targets, (*_, states) = stream.take(batch_positions), self._encode(
                weights, stream, batch_positions
            )
            log_probs = self._class_softmax(
                weights, states, targets
            ).log_probabilities()
            log_probs += self._token_softmax(weights, states, targets)[
                0
            ].log_probabilities()
            result[order[batch]] = log_probs
        return result

    def gradient(
        self, weights: Weights, stream: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood as a flat vector."""
        flat = np.zeros(self.n_weights, weights.hidden.dtype)
        grads = self.views(flat)
        for name, rows, grad in self._slopes(weights, stream, positions):
            getattr(grads, name)[rows] = grad
        return flat

    def descend(
        self,
        weights: Weights,
        accumulators: Weights,
        stream: np.ndarray,
        positions: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Apply one Adagrad update in place; `accumulators` holds the sums of squared gradients."""
        for name, rows, grad in self._slopes(weights, stream, positions):
            param = getattr(weights, name)
            accumulator = getattr(accumulators, name)
            if isinstance(rows, slice):
                _adagrad_update(param[rows], accumulator[rows], grad, learning_rate)
            else:
                copies = param.take(rows, axis=0), accumulator.take(rows, axis=0)
                _adagrad_update(*copies, grad, learning_rate)
                param[rows], accumulator[rows] = copies

    def _slopes(
        self, weights: Weights, stream: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the gradient in chunks of (`Weights` field, rows, gradient), skipping unused
        embeddings. A chunk's weights are not read again, so they can be updated immediately.
        """
        positions = positions.take(self._class_order(stream, positions))
        targets = stream.take(positions)
        all_rows = slice(None)
        context, inputs, activations, states = self._encode(weights, stream, positions)

        softmax = self._class_softmax(weights, states, targets)
        grad_logits = softmax.odds.reshape(len(positions), -1)
        grad_logits *= softmax.to_errors()
        grad_hidden = _blocked_matmul(grad_logits, weights.classes[:-1].T.copy())
        yield "classes", all_rows, _blocked_transpose_matmul(states, grad_logits)

        grad_hidden += yield from self._token_slopes(weights, states, targets)
        np.square(activations, out=activations)
        grad_hidden *= np.subtract(1, activations, out=activations)
        hidden_transposed = weights.hidden.T.copy()
        yield "hidden_bias", all_rows, np.ones(
            len(positions), grad_hidden.dtype
        ) @ grad_hidden
        yield "hidden", all_rows, _blocked_transpose_matmul(inputs, grad_hidden)
        grad_inputs = _blocked_matmul(
            grad_hidden, hidden_transposed, out=inputs
        ).reshape(-1, self.n_embedding)
        yield "embeddings", *_sum_by_id(context.ravel(), grad_inputs)

    def _token_slopes(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> Generator:
        """Yield the token layers' gradient chunks and return the hidden states' gradient."""
        softmax, class_blocks = self._token_softmax(weights, states, targets)
        scales = softmax.to_errors()
        scaled_states = states * scales
        grad_states = np.empty((len(states), self.n_hidden), states.dtype)
        for chunk_slice, class_slices in self._pieces:
            grad_chunk = np.empty_like(weights.tokens[chunk_slice])
            for class_id, class_slice in class_slices:
                if class_id in class_blocks:
                    (rows, grad_logits), layer = (
                        class_blocks[class_id],
                        weights.token_layers[class_id],
                    )
                    grad_logits.dot(layer[:-1].T, grad_states[rows])
                    scaled_states[rows].T.dot(
                        grad_logits, grad_chunk[class_slice].reshape(layer.shape)
                    )
                else:
                    grad_chunk[class_slice] = 0
            yield "tokens", chunk_slice, grad_chunk
        grad_states *= scales
        return grad_states

    @cached_property
    def _pieces(self) -> list[tuple[slice, list]]:
        """Chunks of adjacent token layers, as (slice of `tokens`, per-class slices within it)."""
        edges, chunks = self.class_edges, []
        offsets = (edges * (self.n_hidden + 1)).tolist()
        for _, group in groupby(
            range(len(edges) - 1), lambda i: edges[i] // _CHUNK_TOKENS
        ):
            class_ids = list(group)
            start = offsets[class_ids[0]]
            class_slices = [
                (i, slice(offsets[i] - start, offsets[i + 1] - start))
                for i in class_ids
            ]
            chunks.append((slice(start, offsets[class_ids[-1] + 1]), class_slices))
        return chunks

    @cached_property
    def _token_classes(self) -> np.ndarray:
        return offsets_to_segment_ids(self.class_edges).astype(
            np.min_scalar_type(self.max_classes)
        )

    def _class_order(self, stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self._token_classes.take(stream.take(positions)).argsort(kind="stable")

    def _encode(
        self, weights: Weights, stream: np.ndarray, positions: np.ndarray
    ) -> tuple:
        """Return context ids, their embeddings, activations and states (activations plus a bias column)."""
        context = np.empty((len(positions), 2 * self.reach), np.intp)
        for column, offset in enumerate(
            filter(None, range(-self.reach, self.reach + 1))
        ):
            context[:, column] = stream.take(positions + offset)
        inputs = weights.embeddings.take(context, axis=0).reshape(len(positions), -1)
        hidden = _blocked_matmul(inputs, weights.hidden)
        hidden += weights.hidden_bias
        states = np.empty((len(positions), self.n_hidden + 1), hidden.dtype)
        states[:, :-1], states[:, -1] = np.tanh(hidden, out=hidden), 1
        return context, inputs, hidden, states

    def _class_softmax(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> _SoftmaxResult:
        logits = _blocked_matmul(states, weights.classes)
        widths = np.full(len(logits), logits.shape[1])
        return _softmax(logits.ravel(), widths, self._token_classes.take(targets))

    def _token_softmax(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> tuple:
        """Return the within-class softmax and each class's rows and `odds` block.

        `targets` must be sorted by class.
        """
        edges = self.class_edges
        classes = self._token_classes.take(targets)
        bounds = classes.searchsorted(np.arange(len(edges), dtype=classes.dtype))
        counts = bounds[1:] - bounds[:-1]
        sizes = edges[1:] - edges[:-1]
        logits = np.empty(counts @ sizes, states.dtype)
        bounds = bounds.tolist()
        class_blocks = {}
        end = 0
        for class_id in counts.nonzero()[0].tolist():
            rows = slice(bounds[class_id], bounds[class_id + 1])
            layer = weights.token_layers[class_id]
            start = end
            end = end + (rows.stop - rows.start) * layer.shape[1]
            block = logits[start:end].reshape(-1, layer.shape[1])
            class_blocks[class_id] = rows, states[rows].dot(layer, block)
        return (
            _softmax(logits, sizes.repeat(counts), targets - edges[:-1].repeat(counts)),
            class_blocks,
        )

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.n_tokens + 1, self.n_embedding),
            (2 * self.reach * self.n_embedding, self.n_hidden),
            (self.n_hidden,),
            (self.n_hidden + 1, len(self.class_edges) - 1),
            ((self.n_hidden + 1) * self.n_tokens,),
        ]


def _block_slices(length: int, block_size: int) -> list[slice]:
    return [
        slice(start, min(start + block_size, length))
        for start in range(0, length, block_size)
    ]


def _blocked_matmul(
    rows: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute `rows @ matrix` in row blocks, which BLAS multiplies without copying them first."""
    out = np.empty((len(rows), matrix.shape[1]), rows.dtype) if out is None else out
    for block in _block_slices(len(rows), _BLOCK_ROWS):
        np.matmul(rows[block], matrix, out[block])
    return out


def _blocked_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` in row blocks, as in `_blocked_matmul`."""
    return sum(
        left[block].T.dot(right[block])
        for block in _block_slices(len(left), _BLOCK_ROWS)
    )


def _softmax(
    logits: np.ndarray, widths: np.ndarray, targets: np.ndarray
) -> _SoftmaxResult:
    """Compute a softmax over each segment of `logits`, in place; `widths` gives the segment lengths."""
    starts = widths.cumsum() - widths
    target_indices = starts + targets
    target_logits = logits.take(target_indices)
    if max(logits.max(), -target_logits.min()) > _MAX_SAFE_LOGIT:
        logits -= np.maximum.reduceat(logits, starts).repeat(widths)
        target_logits = logits.take(target_indices)
    exp_logits = np.exp(logits, out=logits)
    if (widths == widths[0]).all():
        totals = exp_logits.reshape(len(widths), -1).dot(
            np.ones(widths[0], exp_logits.dtype)
        )
    else:
        totals = np.add.reduceat(exp_logits, starts)
    return _SoftmaxResult(exp_logits, totals, target_indices, target_logits)


def _adagrad_update(
    weights: np.ndarray, accumulator: np.ndarray, grad: np.ndarray, learning_rate: float
) -> None:
    scratch = np.square(grad)
    accumulator += scratch
    grad /= np.sqrt(accumulator, out=scratch)
    grad *= learning_rate
    weights -= grad


def _sum_by_id(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group `rows` by `ids` and return the distinct ids and the sum for each."""
    distinct_ids = np.flatnonzero(np.bincount(ids) > 0)
    ranks = np.empty(distinct_ids[-1] + 1, np.intp)
    ranks[distinct_ids] = np.arange(len(distinct_ids))
    # View the values as complex numbers to add two columns at a time.
    values = (
        rows if rows.shape[1] % 2 else rows.view(np.result_type(rows, np.complex64))
    )
    sums = np.zeros((len(distinct_ids), values.shape[1]), values.dtype)
    flat_indices = (
        np.arange(sums.size).reshape(sums.shape).take(ranks.take(ids), axis=0)
    )
    np.add.at(sums.ravel(), flat_indices.ravel(), values.ravel())
    return distinct_ids, sums.view(rows.dtype)
