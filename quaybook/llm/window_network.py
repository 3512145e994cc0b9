"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and fed through one tanh layer. The output is a hierarchical softmax over
groups of classes, classes within a group and bundles of tokens within a class (Goodman, "Classes for fast maximum
entropy training", 2001). A frequent token has its own bundle; larger bundles are binary trees whose internal nodes
(`forks`) lead to the token (Morin and Bengio, 2005). This gives an exact distribution over all tokens, at a cost
logarithmic in the vocabulary size.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate, chain, pairwise
from math import prod
from typing import NamedTuple

import numpy as np

_LEVELS = 3

# Target fraction of the corpus per bundle. Each token in a bundle keeps its own embedding and probability.
_BUNDLE_SHARE = 2**-10

# Up to this logit magnitude, exponentials and their sums fit in float32 without subtracting the maximum.
_MAX_SAFE_LOGIT = 60

# AdaGrad's step size decays. Tree nodes start at the corpus log-odds, but random embeddings need larger updates.
_EMBEDDING_LR_MULTIPLIER = 5

# AdaGrad epsilon: keeps row gradients below this magnitude from being scaled up to a full step.
_MIN_GRADIENT = 0.01

# Process large arrays in blocks that stay in the CPU cache between operations.
_BLOCK_ROWS = 896
_BLOCK_NODES = 5120
_TOKENS_PER_TRAVERSAL = 2**15
_CACHE_LINE_BYTES = 64

# Number of top levels in a bundle's tree where unshared nodes are too rare to be worth handling separately.
_CROWDED_STEPS = 3


class Layers(NamedTuple):
    """Per-layer views of one flat array. The last column is the bias in every layer except the embeddings."""

    embeddings: np.ndarray
    hidden: np.ndarray
    outputs: np.ndarray
    forks: np.ndarray


class RowGradient(NamedTuple):
    """A sparse gradient over distinct rows of a layer. All other rows have zero gradient."""

    rows: np.ndarray | slice
    values: np.ndarray

    @classmethod
    def summed(
        cls,
        rows: np.ndarray,
        terms: np.ndarray,
        sources: np.ndarray | None = None,
        weights: np.ndarray | None = None,
    ) -> "RowGradient":
        """Sum `terms[n]`, or `weights[n] * terms[sources[n]]`, grouped by `rows[n]`. The last term must be zero."""
        order, rows = _sorted(rows)
        if weights is None:
            return cls.of_runs(rows, terms, order)
        return cls.of_runs(rows, terms, sources.take(order), weights.take(order))

    @classmethod
    def of_runs(
        cls,
        rows: np.ndarray,
        terms: np.ndarray,
        sources: np.ndarray,
        weights: np.ndarray | None = None,
    ) -> "RowGradient":
        """Compute a segmented sum: like `summed`, but equal row indices must be contiguous.

        Each segment is padded with the last term to a power-of-two length, and equal lengths are summed in one batch.
        """
        starts = np.flatnonzero(np.append(len(rows) > 0, rows[1:] != rows[:-1]))
        counts = np.diff(starts, append=len(rows))
        order = np.append(sources, len(terms) - 1)
        unique_rows = np.empty_like(starts)
        sums = np.empty((len(starts), terms.shape[1]), terms.dtype)
        for bits, segments, span in _group_by_bit_length(counts - 1):
            offsets = np.arange(2**bits)[:, None]
            indices = starts.take(segments) + offsets
            if bits > 1:
                indices[offsets >= counts.take(segments)] = len(rows)
            unique_rows[span], term_ids = rows.take(indices[0]), order.take(indices)
            if weights is not None:
                np.einsum(
                    "tru,tr->ru",
                    terms.take(term_ids, axis=0),
                    weights.take(indices, mode="clip"),
                    out=sums[span],
                )
            elif bits:
                np.add.reduce(terms.take(term_ids, axis=0), out=sums[span])
            else:
                terms.take(term_ids[0], axis=0, out=sums[span], mode="clip")
        return cls(unique_rows, sums)


class SoftmaxTree(NamedTuple):
    """A hierarchical softmax over bundles. The softmaxes on the path to a class are stacked into one matrix product.

    Attributes:
        rows: the output-layer row indices of all stacks, concatenated.
        stacks: per class, its slice of `rows` and a (level, row) mask that is 1 where the row belongs to the level.
        edges: the first bundle of each class, followed by the end of the last class.
        choices: per level and bundle, the index of the target output in its class's stack.
        biases: per output, the log of its relative token frequency within its softmax.
    """

    rows: np.ndarray
    stacks: list[tuple[slice, np.ndarray]]
    edges: np.ndarray
    choices: np.ndarray
    biases: np.ndarray

    @classmethod
    def build(cls, frequencies: np.ndarray) -> "SoftmaxTree":
        """Build the tree bottom-up. Balancing sibling groups by summed sqrt(frequency) needs the fewest outputs."""
        paths = []
        biases = []
        nodes = np.arange(len(frequencies))
        for level in range(_LEVELS):
            sqrt_probs = np.sqrt(frequencies / frequencies.sum())
            groups = (
                np.floor(np.cumsum(sqrt_probs) - sqrt_probs)
                if level < _LEVELS - 1
                else np.zeros(len(sqrt_probs))
            )
            _, starts, parents, counts = np.unique(
                groups, return_index=True, return_inverse=True, return_counts=True
            )
            ancestors = parents[nodes]
            paths.append(
                (
                    len(biases) + starts[ancestors],
                    counts[ancestors],
                    nodes - starts[ancestors],
                )
            )
            totals = np.add.reduceat(frequencies, starts)
            biases += np.log(frequencies / totals[parents]).tolist()
            frequencies, nodes = totals, ancestors
        first_rows, sizes, choices = np.stack(paths, axis=1)
        rows = []
        stacks = []
        edges = np.unique(first_rows[0], return_index=True)[1]
        for first_row, size in zip(first_rows.T[edges], sizes.T[edges], strict=True):
            level_masks = np.eye(_LEVELS, dtype=np.float32).repeat(size, axis=1)
            stacks.append(
                (slice(len(rows), len(rows) + level_masks.shape[1]), level_masks)
            )
            rows += chain(*map(range, first_row, first_row + size))
        choices += sizes.cumsum(axis=0) - sizes
        return cls(
            np.array(rows),
            stacks,
            np.append(edges, len(nodes)),
            choices,
            np.array(biases),
        )


class Bundles(NamedTuple):
    """Contiguous token ranges, each forming the leaves of a binary tree in which node n has children 2n and 2n + 1.

    Attributes:
        numbers: the bundle id of each token.
        starts, sizes: per bundle, its first token and its token count, which is also the first token's node index.
        depths: per bundle, the maximum leaf depth over this and all preceding bundles.
    """

    numbers: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    depths: np.ndarray

    @classmethod
    def build(cls, frequencies: np.ndarray) -> "Bundles":
        preceding_share = (np.cumsum(frequencies) - frequencies) / frequencies.sum()
        _, starts, sizes = np.unique(
            preceding_share // _BUNDLE_SHARE, return_index=True, return_counts=True
        )
        bundle_ids = np.repeat(np.arange(len(starts), dtype=np.uint16), sizes)
        depths = np.maximum.accumulate(_bit_lengths(sizes - 1))
        return cls(bundle_ids, starts.astype(np.int32), sizes.astype(np.int32), depths)

    def biases(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the corpus log-odds of the right (odd) branch at each internal node."""
        branch_counts = np.zeros((2, len(self.numbers) - len(self.starts)))
        for start in range(0, len(self.numbers), _TOKENS_PER_TRAVERSAL):
            tokens = np.arange(
                start, min(start + _TOKENS_PER_TRAVERSAL, len(self.numbers))
            )
            for span, rows, signs in self.walk(tokens, self.numbers[tokens]):
                for counts, sign in zip(branch_counts, (-1, 1), strict=True):
                    np.add.at(
                        counts,
                        rows.ravel(),
                        ((signs == sign) * frequencies[start:][span]).ravel(),
                    )
        return np.log(branch_counts[1] / branch_counts[0])

    def tree_order(self, tokens: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Return indices that sort tokens by bundle and left-to-right leaf order, making each subtree contiguous."""
        sizes = self.sizes.take(numbers)
        n_deepest_leaves = 2 * self.sizes - (1 << _bit_lengths(self.sizes - 1))
        shifted = tokens + n_deepest_leaves.take(numbers)
        return _sorted(
            shifted - sizes * (shifted >= self.starts.take(numbers) + sizes)
        )[0]

    def walk(
        self, tokens: np.ndarray, numbers: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield root-to-leaf paths for tokens sorted by bundle, as (slice, node rows, branch signs) per block.

        A block contains whole bundles. Rows and signs are indexed by (depth, token). The sign is 1 for the odd child
        and -1 for the even child. Shorter paths in a block are padded with sign 0 at row 0, which is a bundle's root.
        """
        sizes = self.sizes[numbers]
        starts = self.starts[numbers]
        depths = self.depths[numbers]
        leaves = tokens - starts + sizes
        row_offsets = starts - numbers.astype(np.intp) - 1
        leaf_depths = _bit_lengths(leaves) - 1
        leaves <<= depths - leaf_depths
        shifts = np.arange(depths[-1], -1, -1, dtype=leaves.dtype)[:, None]
        edges = np.searchsorted(depths, shifts[::-1, 0], side="right").tolist()
        splits = []
        for depth, (start, stop) in enumerate(pairwise(edges), 1):
            splits += range(start, stop, _BLOCK_NODES // depth)
        splits = sorted(set(np.searchsorted(numbers, numbers[splits]).tolist()))
        for start, stop, min_depth in zip(
            splits,
            [*splits[1:], len(tokens)],
            np.minimum.reduceat(leaf_depths, splits).tolist(),
        ):
            nodes = leaves[start:stop] >> shifts[-depths[start] - 1 :]
            rows = nodes[:-1].astype(np.intp)
            signs = ((2 * nodes[1:] & 2) - 1).astype(np.float32)
            rows += row_offsets[start:stop]
            is_padding = nodes[min_depth:-1] >= sizes[start:stop]
            rows[min_depth:][is_padding] = signs[min_depth:][is_padding] = 0
            yield slice(start, stop), rows, signs


class UnsharedNodes(NamedTuple):
    """Internal nodes used by only one window in a batch. Each gradient is the residual times that window's input.

    Attributes:
        rows, weights, misses: indexed by (depth, window). `misses` holds the residuals, zeroed at shared nodes.
        inputs: the hidden activations of each window.
    """

    rows: np.ndarray
    weights: np.ndarray
    misses: np.ndarray
    inputs: np.ndarray


class WindowNetwork:
    """The network architecture and its `parameters`.

    Args:
        frequencies: a positive count per token, in descending order. Used to build the tree and to initialize
            the biases so that the untrained network predicts the corpus unigram distribution.
        radius: the number of context tokens on each side.
        width: the embedding dimension and hidden layer size.
    """

    def __init__(self, frequencies: np.ndarray, radius: int, width: int) -> None:
        self.radius = radius
        self.boundary = len(frequencies)
        self._offsets = np.delete(np.arange(-radius, radius + 1), radius)
        self._bundles = Bundles.build(frequencies)
        self._tree = SoftmaxTree.build(np.bincount(self._bundles.numbers, frequencies))
        node_biases = self._bundles.biases(frequencies)
        self._shapes = Layers(
            embeddings=(len(frequencies) + 1, width),
            hidden=(width, 2 * radius * width + 1),
            outputs=(len(self._tree.biases), width + 1),
            forks=(len(node_biases), width + 1),
        )

        self.parameters = allocate_parameters(sum(map(prod, self._shapes)))
        layers = self.layers(self.parameters)
        rng = np.random.default_rng(0)
        rng.standard_normal(dtype=np.float32, out=layers.embeddings)
        layers.embeddings[:] *= 0.3
        layers.hidden[:] = rng.normal(
            0, self._shapes.hidden[1] ** -0.5, self._shapes.hidden
        )
        layers.outputs[:, -1] = self._tree.biases
        layers.forks[:, -1] = node_biases

    def class_order(self, tokens: np.ndarray) -> np.ndarray:
        """Argsort tokens, and thus classes. Batches with few classes need fewer, larger matmuls and fewer nodes."""
        return _sorted(tokens)[0]

    def log_probabilities(
        self,
        stream: np.ndarray,
        positions: np.ndarray,
        gradient: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log-probability of the token at each position in `stream`, given its context.

        Args:
            gradient: a zeroed buffer shaped like the parameters, to receive the negative log-likelihood gradient.
        """
        if gradient is not None:
            self._write_gradient(stream, positions, self.layers(gradient))
        targets = stream[positions]
        bundles = self._bundles.numbers.take(targets).astype(np.intp)
        order = np.argsort(bundles, kind="stable")
        layers = self.layers(self.parameters)
        targets = targets[order]
        bundles = bundles[order]
        hidden = _compute_hidden_units(
            layers, self._neighbours(stream, positions[order])
        )
        scores = np.empty(len(positions))
        for block, _, level_masks, logits, target_idx in self._softmaxes(
            layers.outputs[self._tree.rows], bundles, hidden
        ):
            target_logits = logits.ravel()[target_idx].reshape(_LEVELS, -1)
            scores[block] = (
                target_logits - np.log(level_masks @ np.exp(logits, out=logits))
            ).sum(axis=0)
        for block, rows, signs in self._bundles.walk(targets, bundles):
            log_odds = signs * np.einsum(
                "swu,wu->sw", layers.forks.take(rows, axis=0), hidden[block]
            )
            scores[block] += (
                np.minimum(log_odds, 0)
                - np.log(np.abs(signs) + np.exp(-np.abs(log_odds)))
            ).sum(axis=0)
        result = np.empty_like(scores)
        result[order] = scores
        return result

    def gradient(
        self,
        stream: np.ndarray,
        positions: np.ndarray,
        on_unshared: Callable[[UnsharedNodes], None],
    ) -> list[RowGradient]:
        """Return the per-layer gradient of the summed negative log-likelihood. Unused rows add no cost.

        Args:
            on_unshared: called with unshared nodes while they are in the CPU cache. It may update them immediately,
                as the batch does not read them again. They are excluded from the returned gradient.
        """
        targets = stream[positions]
        bundles = self._bundles.numbers.take(targets).astype(np.intp)
        order = self._bundles.tree_order(targets, bundles)
        layers = self.layers(self.parameters)
        targets = targets[order]
        bundles = bundles[order]
        context_ids = self._neighbours(stream, positions[order])
        weights = layers.hidden[:, :-1].copy()
        embeddings = _allocate_aligned(
            (len(positions) + 1, weights.shape[1]), weights.dtype
        )
        hidden = _compute_hidden_units(layers, context_ids, embeddings)
        errors, output_grad = self._softmax_gradient(layers.outputs, bundles, hidden)
        node_grad = self._fork_gradient(
            layers.forks, targets, bundles, hidden, errors, on_unshared
        )

        # Overwrite each block of embeddings with its gradient in place.
        hidden_grad, embeddings[-1] = np.zeros_like(layers.hidden), 0
        for block in _blocks(0, len(positions)):
            preactivation_grad = (errors[block] * (1 - np.square(hidden[block])))[
                :, :-1
            ]
            hidden_grad[:, :-1] += preactivation_grad.T @ embeddings[block]
            hidden_grad[:, -1] += hidden[block, -1] @ preactivation_grad
            np.matmul(preactivation_grad, weights, out=embeddings[block])
        return [
            RowGradient.summed(
                context_ids.ravel(), embeddings.reshape(-1, len(weights))
            ),
            RowGradient(slice(None), hidden_grad),
            RowGradient(slice(None), output_grad),
            node_grad,
        ]

    def _write_gradient(
        self, stream: np.ndarray, positions: np.ndarray, zeroed_grads: Layers
    ) -> None:
        def accumulate_unshared(nodes: UnsharedNodes) -> None:
            np.add.at(
                zeroed_grads.forks, nodes.rows, nodes.misses[:, :, None] * nodes.inputs
            )

        for layer, (rows, values) in zip(
            zeroed_grads,
            self.gradient(stream, positions, accumulate_unshared),
            strict=True,
        ):
            layer[rows] = values

    def _neighbours(self, stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
        context_ids = np.empty((len(positions), len(self._offsets)), np.intp)
        for column, offset in zip(context_ids.T, self._offsets, strict=True):
            column[:] = stream[positions + offset]
        return context_ids

    def _softmaxes(
        self, stacked: np.ndarray, bundles: np.ndarray, hidden: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (block, stack slice, level masks, logits, flat target indices) per block of same-class windows."""
        # Activations are bounded by 1, so small weights rule out large logits.
        is_safe = (np.abs(stacked) @ np.ones_like(stacked[0])).max() <= _MAX_SAFE_LOGIT
        edges = pairwise(np.searchsorted(bundles, self._tree.edges).tolist())
        blocks = [
            (block, *stack)
            for stack, span in zip(self._tree.stacks, edges)
            for block in _blocks(*span)
        ]
        starts, sizes = np.array(
            [(block.start, block.stop - block.start) for block, _, _ in blocks]
        ).T
        target_idx = self._tree.choices.take(bundles, axis=1) * sizes.repeat(sizes)
        target_idx += np.arange(len(bundles)) - starts.repeat(sizes)
        for block, stack_slice, level_masks in blocks:
            logits = stacked[stack_slice] @ hidden[block].T.copy()
            if not is_safe and max(logits.max(), -logits.min()) > _MAX_SAFE_LOGIT:
                logits -= level_masks.T @ np.array(
                    [logits[mask > 0].max(axis=0) for mask in level_masks]
                )
            yield block, stack_slice, level_masks, logits, target_idx[:, block].ravel()

    def _softmax_gradient(
        self, outputs: np.ndarray, bundles: np.ndarray, hidden: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the softmax loss gradients with respect to the hidden activations and the output weights."""
        stacked = outputs.take(self._tree.rows, axis=0)
        errors = np.empty_like(hidden)
        stacked_grad = np.zeros_like(stacked)
        for block, stack_slice, level_masks, logits, target_idx in self._softmaxes(
            stacked, bundles, hidden
        ):
            residuals = np.exp(logits, out=logits)
            residuals *= level_masks.T @ (1 / (level_masks @ residuals))
            residuals.ravel()[target_idx] -= 1
            stacked_grad[stack_slice] += residuals @ hidden[block]
            np.matmul(residuals.T, stacked[stack_slice], out=errors[block])
        flat_idx = (
            np.arange(outputs.size).reshape(outputs.shape).take(self._tree.rows, axis=0)
        )
        return errors, np.bincount(flat_idx.ravel(), stacked_grad.ravel()).astype(
            outputs.dtype
        ).reshape(outputs.shape)

    def _fork_gradient(
        self,
        forks: np.ndarray,
        targets: np.ndarray,
        bundles: np.ndarray,
        hidden: np.ndarray,
        errors: np.ndarray,
        on_unshared: Callable[[UnsharedNodes], None],
    ) -> RowGradient:
        """Return the gradient of the internal nodes not passed to `on_unshared`.

        Targets must be in tree order. All nodes, shared or not, backpropagate into `errors` in place.
        """
        terms = [(bundles[:0], bundles[:0], hidden[:0, 0])]
        windows = np.arange(len(targets))
        for block, rows, signs in self._bundles.walk(targets, bundles):
            weights = forks.take(rows, axis=0)
            inputs = hidden[block]
            scaled_signs = -0.5 * signs
            residuals = scaled_signs * (
                1 + np.tanh(scaled_signs * np.einsum("swu,wu->sw", weights, inputs))
            )
            errors[block] += np.einsum("swu,sw->wu", weights, residuals)
            node_rows = rows.ravel()
            is_repeat = np.zeros(rows.size + 1, bool)
            np.equal(node_rows[1:], node_rows[:-1], out=is_repeat[1:-1])
            is_repeat[: _CROWDED_STEPS * len(inputs)] = True
            (shared,) = (
                (is_repeat[1:] | is_repeat[:-1]) & (signs.ravel() != 0)
            ).nonzero()
            window_idx = windows[None, block].repeat(len(rows), axis=0)
            terms.append(
                (
                    node_rows[shared],
                    window_idx.ravel()[shared],
                    residuals.ravel()[shared],
                )
            )
            if len(rows) > _CROWDED_STEPS:
                residuals.ravel()[shared] = 0
                on_unshared(
                    UnsharedNodes(
                        rows[_CROWDED_STEPS:],
                        weights[_CROWDED_STEPS:],
                        residuals[_CROWDED_STEPS:],
                        inputs,
                    )
                )
        node_rows, windows, residuals = map(np.concatenate, zip(*terms, strict=True))
        return RowGradient.of_runs(node_rows, hidden, windows, residuals)

    def layers(self, flat: np.ndarray) -> Layers:
        """Split a flat array shaped like the parameters into per-layer views."""
        spans = pairwise(accumulate(map(prod, self._shapes), initial=0))
        return Layers(
            *(
                flat[start:end].reshape(shape)
                for (start, end), shape in zip(spans, self._shapes)
            )
        )


class Optimizer:
    """Apply in-place gradient updates to a network's parameters.

    Dense layers shared by all windows use Adam (Kingma and Ba, 2015). Embeddings and tree nodes grow with the
    vocabulary, so they use row-wise AdaGrad (Duchi et al., 2011), and each step updates only the rows that it used.
    """

    def __init__(self, network: WindowNetwork, learning_rate: float) -> None:
        self._network = network
        self._learning_rate = learning_rate
        self._layers = layers = network.layers(network.parameters)
        self._moments = [
            np.zeros((2, *layer.shape), layer.dtype)
            for layer in (layers.hidden, layers.outputs)
        ]
        self._squares = [
            np.zeros(len(layer), layer.dtype)
            for layer in (layers.embeddings, layers.forks)
        ]
        self._steps = 0

    def step(self, stream: np.ndarray, positions: np.ndarray) -> None:
        """Run one training step on the tokens at the given positions."""
        embedding_grad, hidden_grad, output_grad, node_grad = self._network.gradient(
            stream, positions, self._move_lone_forks
        )
        self._steps += 1
        self._adam(
            self._layers.hidden, hidden_grad.values / len(positions), *self._moments[0]
        )
        self._adam(
            self._layers.outputs, output_grad.values / len(positions), *self._moments[1]
        )
        _adagrad_step(
            self._layers.embeddings,
            embedding_grad,
            self._squares[0],
            _EMBEDDING_LR_MULTIPLIER * self._learning_rate,
        )
        _adagrad_step(
            self._layers.forks, node_grad, self._squares[1], self._learning_rate
        )

    def _move_lone_forks(self, nodes: UnsharedNodes) -> None:
        """Apply AdaGrad without materializing the gradient, whose mean square is `residual**2 * mean(input**2)`."""
        rows, weights, residuals, inputs = nodes
        accumulators = self._squares[1]
        accumulators[rows] = sums = accumulators[rows] + np.square(
            residuals
        ) * _mean_squares(inputs)
        weights -= np.einsum(
            "sw,wu->swu",
            self._learning_rate * residuals / (np.sqrt(sums) + _MIN_GRADIENT),
            inputs,
        )
        _put_rows(self._layers.forks, rows, weights)

    def _adam(
        self,
        layer: np.ndarray,
        gradient: np.ndarray,
        exp_avg: np.ndarray,
        exp_avg_sq: np.ndarray,
    ) -> None:
        # The epsilon keeps the moments of unused parameters from decaying into slow subnormal numbers.
        gradient += 1e-12
        exp_avg += 0.1 * (gradient - exp_avg)
        exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
        layer -= (
            self._learning_rate
            * (1 - 0.99**self._steps) ** 0.5
            * exp_avg
            / (np.sqrt(exp_avg_sq) + 1e-4)
        )


def allocate_parameters(size: int) -> np.ndarray:
    """Allocate a zeroed, cache-line-aligned array, so an embedding lookup touches as few cache lines as possible."""
    return _allocate_aligned((size,), np.float32, np.zeros)


def _allocate_aligned(
    shape: tuple[int, ...], dtype: np.dtype, allocator: Callable = np.empty
) -> np.ndarray:
    buffer = allocator(prod(shape) + _CACHE_LINE_BYTES, dtype)
    return buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES // buffer.itemsize :][
        : prod(shape)
    ].reshape(shape)


def _compute_hidden_units(
    layers: Layers, context_ids: np.ndarray, embeddings_out: np.ndarray | None = None
) -> np.ndarray:
    """Return each window's hidden activations with a trailing 1 for the bias, followed by a zero padding row.

    If given, `embeddings_out` receives each window's concatenated context embeddings.
    """
    weights = np.zeros(
        (layers.hidden.shape[1], len(layers.hidden) + 1), layers.hidden.dtype
    )
    weights[:, :-1] = layers.hidden.T
    hidden = np.empty((len(context_ids) + 1, weights.shape[1]), weights.dtype)
    biases = weights[-1:].repeat(_BLOCK_ROWS, axis=0)
    for block in _blocks(0, len(context_ids)):
        tokens = context_ids[block]
        activations = hidden[block]
        buffer = (
            None
            if embeddings_out is None
            else embeddings_out[block].reshape(*tokens.shape, -1)
        )
        inputs = layers.embeddings.take(tokens, axis=0, out=buffer, mode="clip")
        np.matmul(inputs.reshape(len(tokens), -1), weights[:-1], out=activations)
        activations += biases[: len(activations)]
        np.tanh(activations, out=activations)
        activations[:, -1] = 1
    hidden[-1] = 0
    return hidden


def _adagrad_step(
    layer: np.ndarray, gradient: RowGradient, accumulators: np.ndarray, rate: float
) -> None:
    for block in _blocks(0, len(gradient.rows), 2 * _BLOCK_ROWS):
        rows = gradient.rows[block]
        values = gradient.values[block]
        accumulators[rows] = sums = accumulators[rows] + _mean_squares(values)
        weights = layer.take(rows, axis=0)
        weights -= np.einsum("ij,i->ij", values, rate / (np.sqrt(sums) + _MIN_GRADIENT))
        _put_rows(layer, rows, weights)


def _mean_squares(rows: np.ndarray) -> np.ndarray:
    return np.square(rows) @ np.full(rows.shape[1], 1 / rows.shape[1], rows.dtype)


def _blocks(start: int, stop: int, size: int = _BLOCK_ROWS) -> list[slice]:
    return [
        slice(offset, min(offset + size, stop)) for offset in range(start, stop, size)
    ]


def _bit_lengths(numbers: np.ndarray) -> np.ndarray:
    exact_dtype = np.float32 if numbers.max(initial=0) < 2**24 else np.float64
    return np.frexp(numbers.astype(exact_dtype))[1]


def _group_by_bit_length(
    numbers: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, slice]]:
    """Yield each bit length, the indices of the numbers with that length, and their slice in bit-length order."""
    lengths = _bit_lengths(numbers).astype(np.int8)
    order = np.argsort(lengths, kind="stable")
    for length, (start, stop) in enumerate(
        pairwise(accumulate(np.bincount(lengths).tolist(), initial=0))
    ):
        if start < stop:
            yield length, order[start:stop], slice(start, stop)


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign `table[rows] = values`, copying each row as one contiguous block."""
    row_dtype = f"V{table.shape[1] * table.itemsize}"
    table.view(row_dtype)[:, 0][rows.ravel()] = values.ravel().view(row_dtype)


def _sorted(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and sorted values of integers in [0, 2**31).

    Sorting packed (value, index) keys is faster than `argsort`.
    """
    keys = numbers.astype(np.int64)
    keys <<= 32
    keys |= np.arange(len(keys))
    keys.sort()
    return keys & 0xFFFFFFFF, keys >> 32
