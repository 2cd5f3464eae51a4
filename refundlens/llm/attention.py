"""A small causal self-attention language model over token ids, trained and applied with numpy.

Ids are grouped into classes: frequent ids have their own, others share one
with ids that occur among the same neighbours.  Attention predicts the next
class in two steps, first its group of classes and then the class in the
group; how likely an id is within its class comes from counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASSES, OWN_CLASS, WIDTH = 144, 100, 16
#: Kinds of neighbours by which ids are grouped.
NEIGHBOURS = 32
#: Classes are predicted in groups of this many.
GROUP = 12
#: Ids that one window sees, and how many of them it shares with the window before.
WINDOW, OVERLAP = 32, 8
_WINDOWS_AT_ONCE = 256
_IDS_AT_ONCE = 1 << 20
#: Windows from which each step of training learns.
WINDOWS_A_STEP = 128
_FUTURE = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)


def count_neighbours(ids: np.ndarray, place: np.ndarray, counts: np.ndarray) -> None:
    """Add to ``counts`` how often each id stands after and before each kind of neighbour.

    ``place`` gives the kind of every id of the vocabulary; ``counts`` has ``2 * NEIGHBOURS`` cells for each id.
    """
    for start in range(0, len(ids) - 1, _IDS_AT_ONCE):
        part = ids[start : start + _IDS_AT_ONCE + 1].astype(np.int64)
        counts += np.bincount(part[1:] * 2 * NEIGHBOURS + place[part[:-1]], minlength=len(counts))
        counts += np.bincount(part[:-1] * 2 * NEIGHBOURS + NEIGHBOURS + place[part[1:]], minlength=len(counts))


def neighbour_places(counts: np.ndarray) -> np.ndarray:
    """The kind of neighbour that each id is: frequent ids are their own, all others share the last."""
    place = np.full(len(counts), NEIGHBOURS - 1)
    place[np.argsort(-counts, kind="stable")[: NEIGHBOURS - 1]] = np.arange(min(len(counts), NEIGHBOURS - 1))
    return place


def group_ids(counts: np.ndarray, cells: np.ndarray, n: np.ndarray, seed: int = 5) -> np.ndarray:
    """A class for every id of the vocabulary, by its count and by its neighbours (see ``count_neighbours``)."""
    order = np.argsort(-counts, kind="stable")
    classes = np.full(len(counts), CLASSES - 1)
    classes[order[:OWN_CLASS]] = np.arange(OWN_CLASS)
    near = np.zeros((len(counts), 2 * NEIGHBOURS), np.float32)
    near.reshape(-1)[cells] = n
    seen = order[OWN_CLASS:]
    seen = seen[near[seen].any(1)]
    groups = CLASSES - OWN_CLASS - 1
    if len(seen) == 0:
        return classes
    profile = np.sqrt(near[seen] / near[seen].sum(1, keepdims=True))
    weight = counts[seen].astype(np.float64)
    rng = np.random.default_rng(seed)
    centres = profile[rng.choice(len(seen), groups, p=weight / weight.sum(), replace=len(seen) < groups)]
    for _ in range(12):
        group = (profile @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, group, profile * np.sqrt(weight)[:, None].astype(np.float32))
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-9)
    classes[seen] = OWN_CLASS + group
    return classes


def _chosen(z: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Natural log of the softmax of ``z`` at ``target``; overwrites ``z``."""
    z -= z.max(1, keepdims=True)
    chosen = z[np.arange(len(z)), target]
    np.exp(z, out=z)
    return chosen - np.log(z @ np.ones(z.shape[1], np.float32))


def cut_windows(lengths: np.ndarray, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over sequences laid end to end: place of each first id, ids from there to the sequence's end, first scored position.

    Later windows repeat the last ids of the one before as context and score only what is new.
    """
    step = WINDOW - overlap
    many = 1 + np.maximum(0, -(-(lengths - WINDOW) // step))
    owner = np.repeat(np.arange(len(lengths)), many)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
    begin = np.cumsum(lengths) - lengths
    return begin[owner] + number * step, lengths[owner] - number * step, np.where(number > 0, overlap, 0)


@dataclass
class AttentionModel:
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """States after attention for windows of classes ``x``, and what training needs."""
        w = self.weights
        inputs = w["classes"][x] + w["places"]
        q, k, v = np.split(inputs @ w["attend"], 3, axis=2)
        scores = q @ k.transpose(0, 2, 1) * np.float32(WIDTH**-0.5) + _FUTURE
        scores = np.exp(scores - scores.max(2, keepdims=True))
        scores /= (scores @ np.ones(WINDOW, np.float32))[:, :, None]
        mixed = scores @ v
        return inputs + mixed @ w["mix"], inputs, q, k, v, scores, mixed

    def log_probabilities(self, x: np.ndarray, y: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log of the probability of class ``y`` after each class ``x``, for sequences laid end to end.

        The same sums as ``forward``, with the products of all classes and places taken once.
        """
        w = self.weights
        scale = np.repeat(np.array([WIDTH**-0.5, 1, 1], np.float32), WIDTH)
        class_parts = np.concatenate([w["classes"] @ w["attend"] * scale, w["classes"]], 1)
        place_parts = np.concatenate([w["places"] @ w["attend"] * scale, w["places"]], 1)
        both = np.concatenate([w["mix"], np.eye(WIDTH, dtype=np.float32)])
        group_out, class_out = both @ w["groups"], both @ w["out"]
        out = np.zeros(len(x), np.float32)
        start, left, first = cut_windows(lengths)
        steps = np.arange(WINDOW)
        for k in range(0, len(start), _WINDOWS_AT_ONCE):
            part = slice(k, k + _WINDOWS_AT_ONCE)
            at = start[part, None] + steps
            parts = class_parts[x[np.minimum(at, len(x) - 1)]]
            parts += place_parts
            q, keys, v, inputs = (parts[:, :, i * WIDTH : (i + 1) * WIDTH] for i in range(4))
            scores = np.matmul(q, keys.transpose(0, 2, 1))
            scores += _FUTURE
            scores -= scores.max(2, keepdims=True)
            np.exp(scores, out=scores)
            states = np.concatenate([np.matmul(scores, v) / scores.sum(2, keepdims=True), inputs], 2)
            scored = (steps >= first[part, None]) & (steps < left[part, None])
            at = at[scored]
            states, target = states[scored], y[at]
            group = target // GROUP
            out[at] = _chosen(states @ group_out + w["group_bias"], group)
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(CLASSES // GROUP + 1))
            for g, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
                rows = order[lo:hi]
                own = slice(g * GROUP, (g + 1) * GROUP)
                out[at[rows]] += _chosen(states[rows] @ class_out[g] + w["bias"][own], target[rows] - g * GROUP)
        return out


def _softmax_gradient(z: np.ndarray, target: np.ndarray) -> np.ndarray:
    p = np.exp(z - z.max(1, keepdims=True))
    p /= (p @ np.ones(p.shape[1], np.float32))[:, None]
    p[np.arange(len(p)), target] -= 1
    return p


def untrained(share: np.ndarray, seed: int = 3) -> AttentionModel:
    """A model with random weights that predicts each class by its ``share`` alone."""
    rng = np.random.default_rng(seed)
    shapes = {"classes": (CLASSES, WIDTH), "places": (WINDOW, WIDTH), "attend": (WIDTH, 3 * WIDTH), "mix": (WIDTH, WIDTH),
              "groups": (WIDTH, CLASSES // GROUP), "out": (CLASSES // GROUP, WIDTH, GROUP)}
    w = {name: rng.normal(0, 0.3 if name == "classes" else 0.1, shape).astype(np.float32) for name, shape in shapes.items()}
    share = share + 1.0
    whole = share.reshape(-1, GROUP).sum(1)
    w["bias"] = np.log(share / np.repeat(whole, GROUP)).astype(np.float32)
    w["group_bias"] = np.log(whole / whole.sum()).astype(np.float32)
    return AttentionModel(w)


def _gradients(model: AttentionModel, x: np.ndarray, y: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
    w = model.weights
    flat = lambda a: a.reshape(-1, a.shape[-1])
    states, inputs, q, k, v, scores, mixed = model.forward(x)
    # Positions come group by group, so each group's classes take one product.
    group = np.where(real, y // GROUP, CLASSES // GROUP).reshape(-1)
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(CLASSES // GROUP + 1))
    order = order[: cuts[-1]]
    rows, target, count = flat(states)[order], y.reshape(-1)[order], np.float32(1 / max(1, len(order)))
    to_group = _softmax_gradient(rows @ w["groups"] + w["group_bias"], target // GROUP) * count
    near = to_group @ w["groups"].T
    to_out, to_bias = np.zeros_like(w["out"]), np.zeros_like(w["bias"])
    for g, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])):
        own = slice(g * GROUP, (g + 1) * GROUP)
        to_class = _softmax_gradient(rows[lo:hi] @ w["out"][g] + w["bias"][own], target[lo:hi] - g * GROUP) * count
        to_out[g], to_bias[own] = rows[lo:hi].T @ to_class, to_class.sum(0)
        near[lo:hi] += to_class @ w["out"][g].T
    back = np.zeros_like(states)
    flat(back)[order] = near
    to_mixed = back @ w["mix"].T
    to_scores = to_mixed @ v.transpose(0, 2, 1)
    to_scores = scores * (to_scores - ((to_scores * scores) @ np.ones(WINDOW, np.float32))[:, :, None]) * np.float32(WIDTH**-0.5)
    to_qkv = np.concatenate([to_scores @ k, to_scores.transpose(0, 2, 1) @ q, scores.transpose(0, 2, 1) @ to_mixed], 2)
    to_inputs = back + to_qkv @ w["attend"].T
    to_classes = np.stack([np.bincount(x.reshape(-1), column, CLASSES) for column in flat(to_inputs).T], 1)
    return {"out": to_out, "bias": to_bias, "groups": rows.T @ to_group, "group_bias": to_group.sum(0), "mix": flat(mixed).T @ flat(back),
            "attend": flat(inputs).T @ flat(to_qkv), "places": to_inputs.sum(0), "classes": to_classes}


def improve(model: AttentionModel, x: np.ndarray, y: np.ndarray, lengths: np.ndarray, passes: int = 1, done: float = 0.0, share: float = 1.0,
            seed: int = 3) -> AttentionModel:
    """The model after ``passes`` over all ids of the sequences with Adam, in windows that do not overlap.

    ``done`` is the part of the whole training that came before and ``share`` the part that this is; steps get smaller to the end.
    """
    rng = np.random.default_rng(seed)
    model = AttentionModel({name: value.copy() for name, value in model.weights.items()})
    first, second = ({name: np.zeros_like(v) for name, v in model.weights.items()} for _ in range(2))
    start, left, _ = cut_windows(lengths, 0)
    windows = np.concatenate([rng.permutation(len(start)) for _ in range(passes)])
    steps = -(-len(windows) // WINDOWS_A_STEP)
    for step, part in enumerate(np.array_split(windows, steps), 1):
        at = np.minimum(start[part, None] + np.arange(WINDOW), len(x) - 1)
        grads = _gradients(model, x[at], y[at], np.arange(WINDOW) < left[part, None])
        rate = 0.01 * min(1, step / 20) * (1 - done - share * step / (steps + 1))
        for name, g in grads.items():
            first[name] = 0.9 * first[name] + 0.1 * g
            second[name] = 0.99 * second[name] + 0.01 * g**2
            model.weights[name] -= (rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def train(x: np.ndarray, y: np.ndarray, lengths: np.ndarray, steps: int = 1500) -> AttentionModel:
    """Fit a model on sequences held in memory, in about ``steps`` steps."""
    passes = max(1, round(steps * WINDOWS_A_STEP / len(cut_windows(lengths, 0)[0])))
    return improve(untrained(np.bincount(y, minlength=CLASSES)), x, y, lengths, passes)
