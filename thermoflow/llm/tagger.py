"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

ALPHABET = 130  # ASCII, other letters, everything else


def encode(texts: list[str], length: int) -> np.ndarray:
    """Character classes, one row per text; short texts are filled with 0."""
    codes = np.zeros((len(texts), length), dtype=np.int64)
    for row, text in zip(codes, texts, strict=True):
        points = np.frombuffer(text[:length].encode("utf-32-le"), "<u4")
        row[: len(points)] = np.where(points < 128, points, np.where(points < 0x2000, 128, 129))
    return codes


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Tagger:
    """Tags every character; both directions run side by side in arrays whose first axis is the direction."""

    def __init__(self, tags: int, allowed: np.ndarray, hidden: int = 20, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.barred = np.where(allowed, 0, -1e4)  # transitions (from, to) that no tagging may have
        self.weights = {
            "letters": draw.normal(0, 0.3, (2, ALPHABET, 4 * hidden)), "state": draw.normal(0, 0.2, (2, hidden, 4 * hidden)),
            "out": draw.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags), "moves": np.zeros((tags, tags)),
        }
        self.weights["letters"][:, :, hidden : 2 * hidden] += 1  # remember by default

    def run(self, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Tag scores (time, text, tag), and with ``keep`` what the backward pass needs."""
        n, length = codes.shape
        h, k = self.hidden, self.weights
        both = np.stack([codes.T, codes.T[::-1]])
        state, cell = np.zeros((2, n, h)), np.zeros((2, n, h))
        outputs, steps = np.empty((2, length, n, h)), []
        for t in range(length):
            z = k["letters"][np.arange(2)[:, None], both[:, t]] + state @ k["state"]
            gates, new = squash(z[..., : 3 * h]), np.tanh(z[..., 3 * h :])
            i, f, o = gates[..., :h], gates[..., h : 2 * h], gates[..., 2 * h :]
            before, previous = cell, state
            cell = f * cell + i * new
            shown = np.tanh(cell)
            state = o * shown
            outputs[:, t] = state
            if keep:
                steps.append((i, f, o, new, before, shown, previous))
        features = np.concatenate([outputs[0], outputs[1, ::-1]], axis=-1)
        return features @ k["out"] + k["bias"], [both, features, steps] if keep else []

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Negative log likelihood of the tags, per character, and its gradient."""
        scores, (both, features, steps) = self.run(codes, keep=True)
        length, n, _ = scores.shape
        k, h, moves = self.weights, self.hidden, self.weights["moves"] + self.barred
        # Forward and backward sums of the CRF.
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + log_sum(ahead[t - 1][:, :, None] + moves, 1)
        for t in reversed(range(length - 1)):
            behind[t] = log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        gold, texts = tags.T, np.arange(n)
        right = scores[np.arange(length)[:, None], texts, gold].sum() + moves[gold[:-1], gold[1:]].sum()
        d_scores = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        d_moves = pairs.sum(axis=(0, 1))
        np.add.at(d_moves, (gold[:-1].ravel(), gold[1:].ravel()), -1)
        d_scores[np.arange(length)[:, None], texts, gold] -= 1
        grads = {"moves": d_moves, "bias": d_scores.sum(axis=(0, 1)), "letters": np.zeros_like(k["letters"]),
                 "out": np.tensordot(features, d_scores, ((0, 1), (0, 1))), "state": np.zeros_like(k["state"])}
        d_features = d_scores @ k["out"].T
        d_outputs = np.stack([d_features[..., :h], d_features[::-1, :, h:]])
        d_state, d_cell = np.zeros((2, n, h)), np.zeros((2, n, h))
        for t in reversed(range(length)):
            i, f, o, new, before, shown, previous = steps[t]
            d_state = d_state + d_outputs[:, t]
            d_cell = d_cell + d_state * o * (1 - shown**2)
            dz = np.concatenate([d_cell * new * i * (1 - i), d_cell * before * f * (1 - f), d_state * shown * o * (1 - o),
                                 d_cell * i * (1 - new**2)], axis=-1)
            np.add.at(grads["letters"], (np.arange(2)[:, None], both[:, t]), dz)
            grads["state"] += previous.transpose(0, 2, 1) @ dz
            d_state, d_cell = dz @ k["state"].transpose(0, 2, 1), d_cell * f
        return float(total.sum() - right) / codes.size, {name: g / n for name, g in grads.items()}

    def train(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.02, seed: int = 7) -> float:
        """Fit by Adam; returns the last epoch's mean loss."""
        draw, step, loss = np.random.default_rng(seed), 0, 0.0
        first, second = ({n: np.zeros_like(w) for n, w in self.weights.items()} for _ in range(2))
        for epoch in range(epochs):
            order, losses = draw.permutation(len(codes)), []
            for at in range(0, len(order), batch):
                some = order[at : at + batch]
                value, grads = self.gradient(codes[some], tags[some])
                losses.append(value)
                step += 1
                for name, g in grads.items():
                    g = np.clip(g, -5, 5)
                    first[name] = 0.9 * first[name] + 0.1 * g
                    second[name] = 0.99 * second[name] + 0.01 * g * g
                    change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                    self.weights[name] = self.weights[name] - rate * (1 - epoch / epochs) * change
            loss = float(np.mean(losses))
        return loss

    def tag(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tagging of each text (Viterbi), and for each character how far its tag is ahead of tag 0."""
        scores, _ = self.run(codes)
        moves = self.weights["moves"] + self.barred
        value, back = scores[0], []
        for t in range(1, len(scores)):
            options = value[:, :, None] + moves
            back.append(options.argmax(axis=1))
            value = options.max(axis=1) + scores[t]
        path = [value.argmax(axis=1)]
        texts = np.arange(len(codes))
        for step in reversed(back):
            path.append(step[texts, path[-1]])
        tags = np.stack(path[::-1], axis=1)
        lead = np.take_along_axis(scores.transpose(1, 0, 2), tags[:, :, None], 2)[:, :, 0] - scores[:, :, 0].T
        return tags, lead


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)
