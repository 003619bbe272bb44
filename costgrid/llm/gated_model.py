"""A small gated recurrent language model in numpy.

Words are numbered by frequency, from 0 for the end of a document; the number
after the last one stands for every other word. The softmax is factored into
classes of equally many words of similar frequency: first the class, then the
word in it, both given the state. An untrained model gives the frequencies.
"""

from __future__ import annotations

import numpy as np

END = 0
_WORDS_PER_CLASS = 32
_WINDOW = 16  # steps between two updates of the weights
_SCORED_STEPS = 64  # steps whose states are kept to be scored at once


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _log_chance(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of the chosen column's softmax in each row."""
    x -= x.max(1, keepdims=True)
    picked = x[np.arange(len(x)), chosen]
    return picked - np.log(np.exp(x, out=x) @ np.ones(x.shape[1], x.dtype))


def _summed_rows(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``rows`` and the sum of the ``values`` of each."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    return rows[starts], np.add.reduceat(values[order], starts)


class GatedModel:
    """Weights of the model; ``counts`` are the words' frequencies, ``others`` that of all other words."""

    def __init__(self, counts: np.ndarray, others: int, hidden: int = 16, seed: int = 5):
        self.words, self.hidden = len(counts), hidden
        classes = -(-self.words // _WORDS_PER_CLASS)
        random = np.random.default_rng(seed)
        padded = np.full(classes * _WORDS_PER_CLASS, 1e-9)
        padded[:self.words] = counts + 1.0
        padded = padded.reshape(classes, _WORDS_PER_CLASS)
        sizes = np.append(padded.sum(1), others + 1.0)
        self.weights = {
            "input": random.normal(0, 0.1, (self.words + 1, 3 * hidden)),
            "state": random.normal(0, hidden ** -0.5, (hidden, 3 * hidden)),
            "bias": np.zeros(hidden),
            "class": np.zeros((hidden, classes + 1)),
            "class_bias": np.log(sizes / sizes.sum()),
            "word": np.zeros((classes, _WORDS_PER_CLASS, hidden)),
            "word_bias": np.log(padded / padded.sum(1, keepdims=True)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def vector(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def load(self, vector: np.ndarray) -> GatedModel:
        """Replace the weights by those of ``vector``."""
        at = 0
        for name, old in self.weights.items():
            self.weights[name] = vector[at:at + old.size].reshape(old.shape).astype(np.float32)
            at += old.size
        return self

    def _step(self, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after the words ``before``, and the gates that made it."""
        w, h = self.weights, self.hidden
        given, kept = w["input"][before], state @ w["state"]
        gates = _sigmoid(given[:, :2 * h] + kept[:, :2 * h])
        reset, update = gates[:, :h], gates[:, h:]
        inner = kept[:, 2 * h:] + w["bias"]
        new = np.tanh(given[:, 2 * h:] + reset * inner)
        return new + update * (state - new), reset, update, inner, new

    def log_likelihoods(self, documents: list[np.ndarray], together: int = 2048) -> np.ndarray:
        """Natural log-probability of each document, an array of word numbers that closes with ``END``.

        The state is carried from window to window, so every word counts on all before it.
        """
        out = np.zeros(len(documents))
        lengths = np.array([len(d) for d in documents])
        order = np.argsort(-lengths, kind="stable")
        for first in range(0, len(order), together):
            group = order[first:first + together]
            size, flat = lengths[group], np.concatenate([documents[i] for i in group])
            starts = np.cumsum(size) - size
            state, before = np.zeros((len(group), self.hidden), np.float32), np.full(len(group), END)
            for at in range(0, size[0], _SCORED_STEPS):
                states, targets, owners = [], [], []
                for step in range(at, min(at + _SCORED_STEPS, size[0])):
                    active = int(np.searchsorted(-size, -step, side="left"))
                    state = self._step(before[:active], state[:active])[0]
                    before = flat[starts[:active] + step]
                    states.append(state)
                    targets.append(before)
                    owners.append(group[:active])
                found = self._log_likelihood(np.concatenate(states), np.concatenate(targets))
                out += np.bincount(np.concatenate(owners), found, len(out))
        return out

    def _log_likelihood(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        w = self.weights
        classes = np.where(targets == self.words, len(w["word"]), targets // _WORDS_PER_CLASS)
        found = _log_chance(states @ w["class"] + w["class_bias"], classes)
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[order], np.arange(len(w["word"]) + 1))
        for c in np.flatnonzero(np.diff(ends)):
            at = order[ends[c]:ends[c + 1]]
            found[at] += _log_chance(states[at] @ w["word"][c].T + w["word_bias"][c], targets[at] % _WORDS_PER_CLASS)
        return found

    def train(self, text: np.ndarray, rate: float = 0.2, rows: int = 256) -> GatedModel:
        """Adjust the weights to a stream of documents by truncated backpropagation.

        The stream is read in at most ``rows`` parallel parts, and in fewer if it is short, so that it still
        brings several updates. The state crosses windows and starts anew with each document, while gradients
        end at the window.
        """
        rows = min(rows, -(-len(text) // (16 * _WINDOW)))
        length = -(-len(text) // rows)
        text = np.append(np.resize(text, length * rows).reshape(rows, length), np.full((rows, 1), END), axis=1)
        squares = {k: np.full(v.shape, 1e-6, np.float32) for k, v in self.weights.items()}
        state = np.zeros((rows, self.hidden), np.float32)
        before = np.full((rows, 1), END)
        for at in range(0, length, _WINDOW):
            targets = text[:, at:at + _WINDOW]
            inputs = np.append(before, targets[:, :-1], axis=1)
            before = targets[:, -1:]
            gradients, state = self._gradients(inputs.T, targets.T, state)
            seen, gradient = gradients.pop("input")
            squares["input"][seen] += gradient * gradient
            self.weights["input"][seen] -= rate * gradient / np.sqrt(squares["input"][seen])
            for name, gradient in gradients.items():
                squares[name] += gradient * gradient
                self.weights[name] -= rate * gradient / np.sqrt(squares[name])
        return self

    def _gradients(self, inputs: np.ndarray, targets: np.ndarray,
                   state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients by name, for ``input`` only the rows that were read and theirs, and the last state."""
        w, h = self.weights, self.hidden
        steps, reached = [], []
        for words in inputs:
            state = np.where(words[:, None] == END, np.float32(0), state)
            after, *gates = self._step(words, state)
            steps.append((words, state, *gates))
            reached.append(state := after)
        states, flat = np.concatenate(reached), targets.ravel()
        classes = np.where(flat == self.words, len(w["word"]), flat // _WORDS_PER_CLASS)
        wrong = _softmax(states @ w["class"] + w["class_bias"])
        wrong[np.arange(len(flat)), classes] -= 1
        back = wrong @ w["class"].T
        # Words of one class lie together, so that each class is a few matrix products.
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[order], np.arange(len(w["word"]) + 1)).tolist()
        order = order[:ends[-1]]
        classes, own = classes[order], states[order]
        parts = [(c, slice(a, b)) for c, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        inner = w["word_bias"][classes]
        for c, part in parts:
            inner[part] += own[part] @ w["word"][c].T
        inner = _softmax(inner)
        inner[np.arange(len(order)), flat[order] % _WORDS_PER_CLASS] -= 1
        word, word_bias, inner_back = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"]), np.empty_like(own)
        for c, part in parts:
            word[c] = inner[part].T @ own[part]
            word_bias[c] = inner[part].sum(0)
            inner_back[part] = inner[part] @ w["word"][c]
        back[order] += inner_back
        out = {"class": states.T @ wrong, "class_bias": wrong.sum(0), "word": word, "word_bias": word_bias}
        # What does not depend on later steps is worked out for all of them at once.
        old, reset, update, kept, new = (np.stack(x) for x in list(zip(*steps))[1:])
        to_new, to_update = (1 - update) * (1 - new * new), (old - new) * update * (1 - update)
        to_reset = kept * reset * (1 - reset)
        goes_on, back_state = (inputs != END)[:, :, None].astype(np.float32), np.ascontiguousarray(w["state"].T)
        given = np.empty((*inputs.shape, 3 * h), np.float32)
        d_kept = np.empty_like(given)
        later = np.zeros_like(state)
        back = back.reshape(len(steps), -1, h)
        for step in range(len(steps) - 1, -1, -1):
            error = back[step] + later
            d_new = error * to_new[step]
            d_kept[step, :, :h] = d_new * to_reset[step]
            d_kept[step, :, h:2 * h] = error * to_update[step]
            d_kept[step, :, 2 * h:] = d_new * reset[step]
            given[step, :, 2 * h:] = d_new
            later = (error * update[step] + d_kept[step] @ back_state) * goes_on[step]
        given[:, :, :2 * h] = d_kept[:, :, :2 * h]
        given, d_kept = given.reshape(-1, 3 * h), d_kept.reshape(-1, 3 * h)
        out["state"], out["bias"] = old.reshape(-1, h).T @ d_kept, d_kept[:, 2 * h:].sum(0)
        out["input"] = _summed_rows(inputs.ravel(), given)
        return out, state
