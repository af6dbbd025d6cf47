"""A small character tagger: a bidirectional LSTM under a conditional random field, in numpy.

It reads windows of characters and gives each one a tag: 0 outside, 2k + 1 and 2k + 2 for the first and
the further characters of a span of kind k. Arrays run over time first, then windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TINY = np.float32(1e-30)

#: Letters count caseless, digits as one, everything beyond ASCII as one; 0 stands beyond a text's ends.
SYMBOLS = np.zeros(129, np.uint8)
SYMBOLS[:33] = 1
SYMBOLS[32] = 2
_signs = [c for c in range(33, 127) if not chr(c).isalnum()]
SYMBOLS[_signs] = 3 + np.arange(len(_signs))
SYMBOLS[48:58] = 3 + len(_signs)
SYMBOLS[65:91] = SYMBOLS[97:123] = 4 + len(_signs) + np.arange(26)
SYMBOLS[127:] = 1, 30 + len(_signs)
N_SYMBOLS = int(SYMBOLS.max()) + 1


def symbols(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return SYMBOLS[np.minimum(points, 128)]


@dataclass
class Tagger:
    """Weights by name; the first axis of ``symbol``, ``hidden`` and ``bias`` is the direction."""

    symbol: np.ndarray      # 2, symbols, 4 * cells: input, forget and output gates, then new contents
    hidden: np.ndarray      # 2, cells, 4 * cells
    bias: np.ndarray        # 2, 1, 4 * cells
    output: np.ndarray      # 2, cells, tags
    prior: np.ndarray       # tags
    follow: np.ndarray      # tags, tags

    @classmethod
    def new(cls, kinds: int, cells: int, seed: int) -> Tagger:
        pick, tags = np.random.default_rng(seed), 2 * kinds + 1

        def drawn(*shape: int) -> np.ndarray:
            return (pick.standard_normal(shape) / np.sqrt(cells)).astype(np.float32)

        bias = np.zeros((2, 1, 4 * cells), np.float32)
        bias[:, :, cells:2 * cells] = 1
        return cls(drawn(2, N_SYMBOLS, 4 * cells), drawn(2, cells, 4 * cells), bias,
                   drawn(2, cells, tags), np.zeros(tags, np.float32), np.zeros((tags, tags), np.float32))

    def allowed(self) -> np.ndarray:
        """Which tag may follow which: a further character only continues its own span."""
        tags = np.arange(len(self.prior))
        inner = (tags > 0) & (tags % 2 == 0)
        same = (tags[:, None] + 1) // 2 == (tags[None, :] + 1) // 2
        return ~inner[None, :] | same

    def _read(self, read: np.ndarray) -> tuple[list, np.ndarray]:
        """Runs both directions at once over (time, windows) symbols; returns the steps and hidden states."""
        n, cells = read.shape[1], self.hidden.shape[1]
        both = np.stack([read, read[::-1]], 1)
        state = np.zeros((2, n, cells), np.float32)
        memory, steps = state, []
        states = np.empty((len(read), 2, n, cells), np.float32)
        # One tanh serves all gates, as 2 * sigmoid(x) = 1 + tanh(x / 2).
        half = np.full(4 * cells, 0.5, np.float32)
        half[3 * cells:] = 1
        for t in range(len(read)):
            gates = state @ self.hidden + self.bias
            gates[0] += self.symbol[0][both[t, 0]]
            gates[1] += self.symbol[1][both[t, 1]]
            gates = np.tanh(gates * half)
            gates[..., :3 * cells] = gates[..., :3 * cells] * 0.5 + 0.5
            take, keep, show, new = (gates[..., i * cells:(i + 1) * cells] for i in range(4))
            before = memory
            memory = keep * before + take * new
            bent = np.tanh(memory)
            steps.append((state, before, gates, bent))
            state = states[t] = show * bent
        states[:, 1] = states[::-1, 1].copy()
        return steps, states

    def scores(self, read: np.ndarray) -> np.ndarray:
        """Each character's score for each tag."""
        states = self._read(read)[1]
        return states[:, 0] @ self.output[0] + states[:, 1] @ self.output[1] + self.prior

    def tags(self, read: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tags of whole windows, and how far each one's score exceeds that of being outside."""
        scores = self.scores(read)
        follow = np.where(self.allowed(), self.follow, np.float32(-1e9))
        best = scores[0] - 1e9 * ((np.arange(scores.shape[2]) % 2 == 0) & (np.arange(scores.shape[2]) > 0))
        back = np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            paths = best[:, :, None] + follow
            back[t] = paths.argmax(1)
            best = paths.max(1) + scores[t]
        found = np.empty(read.shape, np.int8)
        found[-1] = best.argmax(1)
        rows = np.arange(read.shape[1])
        for t in range(len(scores) - 1, 0, -1):
            found[t - 1] = back[t][rows, found[t]]
        return found, np.take_along_axis(scores, found[:, :, None].astype(np.int64), 2)[..., 0] - scores[..., 0]

    def _field(self, scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss of the right tags, with its gradients by scores and by ``follow``."""
        steps, n, _ = scores.shape
        weight = np.exp(self.follow) * self.allowed()
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            top = ahead[t - 1].max(1, keepdims=True)
            ahead[t] = np.log(np.exp(ahead[t - 1] - top) @ weight + _TINY) + top + scores[t]
        for t in range(steps - 2, -1, -1):
            after = scores[t + 1] + behind[t + 1]
            top = after.max(1, keepdims=True)
            behind[t] = np.log(np.exp(after - top) @ weight.T + _TINY) + top
        top = ahead[-1].max(1)
        total = np.log(np.exp(ahead[-1] - top[:, None]).sum(1)) + top
        chance = np.exp(ahead + behind - total[:, None])
        moves = np.zeros_like(self.follow)
        for t in range(1, steps):
            top = ahead[t - 1].max(1, keepdims=True)
            moves += weight * (np.exp(ahead[t - 1] - top).T
                               @ np.exp(scores[t] + behind[t] + top - total[:, None]))
        np.subtract.at(moves, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        right = np.take_along_axis(scores, tags[..., None], 2).sum() + self.follow[tags[:-1], tags[1:]].sum()
        np.put_along_axis(chance, tags[..., None], np.take_along_axis(chance, tags[..., None], 2) - 1, 2)
        return float(total.sum() - right) / n, chance / n, moves / n

    def gradients(self, read: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of the right tags of each window, and its gradient by each weight."""
        steps, states = self._read(read)
        scores = states[:, 0] @ self.output[0] + states[:, 1] @ self.output[1] + self.prior
        loss, by_score, by_follow = self._field(scores, tags)
        out = {name: np.zeros_like(value) for name, value in vars(self).items()}
        out["follow"], out["prior"] = by_follow, by_score.sum((0, 1))
        out["output"] = np.stack([np.einsum("tnc,tnk->ck", states[:, d], by_score) for d in range(2)])
        by_state = np.stack([by_score @ self.output[0].T, (by_score @ self.output[1].T)[::-1]], 1)
        cells = self.hidden.shape[1]
        by_gates = np.empty((len(read), 2, read.shape[1], 4 * cells), by_state.dtype)
        later = held = np.zeros((2, 1, 1), np.float32)
        for t in range(len(read) - 1, -1, -1):
            _, before, gates, bent = steps[t]
            take, keep, show, new = (gates[..., i * cells:(i + 1) * cells] for i in range(4))
            at = by_state[t] + later
            held = held + at * show * (1 - bent * bent)
            by_gate = by_gates[t]
            by_gate[..., :cells] = held * new * take * (1 - take)
            by_gate[..., cells:2 * cells] = held * before * keep * (1 - keep)
            by_gate[..., 2 * cells:3 * cells] = at * bent * show * (1 - show)
            by_gate[..., 3 * cells:] = held * take * (1 - new * new)
            held = held * keep
            later = by_gate @ self.hidden.transpose(0, 2, 1)
        for d, seen in enumerate((read, read[::-1])):
            flat = by_gates[:, d].reshape(-1, 4 * cells)
            before = np.stack([step[0][d] for step in steps]).reshape(-1, cells)
            out["hidden"][d], out["bias"][d] = before.T @ flat, flat.sum(0)
            out["symbol"][d] = (seen.reshape(-1) == np.arange(N_SYMBOLS)[:, None]).astype(flat.dtype) @ flat
        return loss, out

    def fit(self, read: np.ndarray, tags: np.ndarray, steps: int, batch: int, seed: int,
            rate: float = 0.02) -> None:
        """Adam over random batches, with a rate that falls to nothing."""
        pick = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in vars(self).items()}
        square = {k: np.zeros_like(v) for k, v in vars(self).items()}
        for step in range(1, steps + 1):
            rows = pick.integers(0, read.shape[1], batch)
            _, found = self.gradients(read[:, rows], tags[:, rows])
            size = np.sqrt(sum(float((g * g).sum()) for g in found.values()))
            for name, gradient in found.items():
                gradient = gradient * min(1.0, 5.0 / (size + 1e-9))
                mean[name] += 0.1 * (gradient - mean[name])
                square[name] += 0.01 * (gradient * gradient - square[name])
                change = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
                setattr(self, name, (getattr(self, name)
                                     - rate * (1 - (step - 1) / steps) * change).astype(np.float32))
