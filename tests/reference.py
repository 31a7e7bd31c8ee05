"""Slow scalar reference implementations used to check the batch kernels."""

from __future__ import annotations

import math


def digamma(x: float) -> float:
    r = 0.0
    while x < 7.0:
        r -= 1.0 / x
        x += 1.0
    f = 1.0 / (x * x)
    return r + math.log(x) - 0.5 / x - f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f * (1 / 240 - f / 132))))


def normalised_beta(weights: dict[int, list[float]], k: int) -> dict[int, list[float]]:
    tot = [sum(w[i] for w in weights.values()) for i in range(k)]
    return {t: [w[i] / tot[i] if tot[i] > 0 else 0.0 for i in range(k)] for t, w in weights.items()}


def infer(terms: list[int], weights: dict[int, list[float]], alpha: float, k: int):
    """Standard variational inference of one record: (mixture, modelled tokens, bound)."""
    beta = normalised_beta(weights, k)
    counts: dict[int, int] = {}
    for t in terms:
        if t in beta and any(b > 0 for b in beta[t]):
            counts[t] = counts.get(t, 0) + 1
    n = sum(counts.values())
    g = [alpha + n / k] * k
    for _ in range(20000):
        e = [math.exp(digamma(x)) for x in g]
        new = [alpha] * k
        for t, c in counts.items():
            ph = [beta[t][i] * e[i] for i in range(k)]
            s = sum(ph)
            for i in range(k):
                new[i] += c * ph[i] / s
        done = max(abs(a - b) for a, b in zip(new, g)) < 1e-13
        g = new
        if done:
            break
    s = sum(g)
    el = [digamma(x) - digamma(s) for x in g]
    bound = math.lgamma(k * alpha) - k * math.lgamma(alpha) - math.lgamma(s)
    bound += sum(math.lgamma(g[i]) + (alpha - g[i]) * el[i] for i in range(k))
    for t, c in counts.items():
        ph = [beta[t][i] * math.exp(el[i]) for i in range(k)]
        z = sum(ph)
        for i in range(k):
            p = ph[i] / z
            if p > 0:
                bound += c * p * (el[i] + math.log(beta[t][i]) - math.log(p))
    return [x / s for x in g], n, bound
