"""Per-record topic inference on NumPy batches.

These kernels run inside Arrow batches (``mapInArrow``): Spark partitions the
records, and each batch solves many records at once with array operations.
A batch is described by flat arrays over its (record, bucket) pairs:

``doc``     index of the record within the batch, ascending;
``count``   number of the record's tokens in the bucket;
``beta``    the bucket's row of the topic-term matrix, shape (pairs, K).

Standard inference (Blei, Ng and Jordan, 2003) iterates
``phi_wk ~ beta_kw exp(digamma(g_k))`` and ``g_k = alpha + sum_w c_w phi_wk``
from ``g_k = alpha + N/K`` to the fixed point and reports ``g / sum(g)`` and
the variational lower bound.

Compatibility inference reproduces older scoring code: ``g`` starts at 1/K,
``g`` is updated after every single bucket, buckets are visited in ascending
order, the topic-term matrix holds raw counts, and the loop stops on that
code's likelihood test.  Its ``g`` can be negative or NaN; it is returned as is.
"""

from __future__ import annotations

import numpy as np

from kwtopics.operators.special import digamma, lgamma

_MOST_PASSES = 2000  # beyond it a record counts as not converging
_PLAIN_PASSES = 100  # records that need more are slow, and leap ahead between passes


def _segment_sum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, axis=0)


def _pass(g: np.ndarray, count: np.ndarray, beta: np.ndarray, starts: np.ndarray, local: np.ndarray, alpha: float) -> np.ndarray:
    """Share out every record's tokens by ``g`` and return the ``g`` that follows."""
    e = np.exp(digamma(g) - digamma(g.sum(axis=1))[:, None])
    phi = beta * e[local]
    phi /= phi.sum(axis=1, keepdims=True)
    return alpha + _segment_sum(count[:, None] * phi, starts)


def _leap(g: np.ndarray, count: np.ndarray, beta: np.ndarray, starts: np.ndarray, local: np.ndarray, alpha: float) -> np.ndarray:
    """Two passes, carried on in their direction wherever that raises the bound (Varadhan and Roland, 2008).

    Long records under topics that hardly differ move by tiny, almost equal
    steps; this takes many of them at once and has the same fixed points.
    """
    one = _pass(g, count, beta, starts, local, alpha)
    two = _pass(one, count, beta, starts, local, alpha)
    step, bend = one - g, two - 2 * one + g
    size = np.linalg.norm(step, axis=1) / np.maximum(np.linalg.norm(bend, axis=1), 1e-300)
    size = np.clip(size, 1.0, 1e6)[:, None]
    far = g + 2 * size * step + size**2 * bend
    inside = (far >= alpha).all(axis=1)
    far = np.where(inside[:, None], far, two)
    bounds = [_bound(local, count, beta, x, np.arange(len(g)), starts, alpha, g.shape[1]) for x in (far, two)]
    return np.where((bounds[0] >= bounds[1])[:, None], far, two)


def standard_inference(
    doc: np.ndarray,
    count: np.ndarray,
    beta: np.ndarray,
    n_docs: int,
    alpha: float,
    k: int,
    tol: float = 1e-10,
    max_iter: int | None = None,
    with_bound: bool = False,
):
    """Return (topics (n_docs, K), n_tokens (n_docs,), bound (n_docs,) or None).

    Records without pairs keep ``g = alpha`` (mixture 1/K, bound 0).
    """
    gamma = np.full((n_docs, k), float(alpha))
    n_tok = np.zeros(n_docs)
    bound = np.zeros(n_docs) if with_bound else None
    if len(doc) == 0:
        return gamma / gamma.sum(axis=1, keepdims=True), n_tok, bound
    starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    ids = doc[starts]
    n_tok[ids] = _segment_sum(count, starts)
    g = alpha + (n_tok[ids] / k)[:, None] * np.ones((1, k))
    # Work on the records that have pairs; shrink the set as records converge.
    act_pos = np.arange(len(ids))
    act_rows = np.arange(len(doc))
    act_starts = starts.copy()
    act_local = np.repeat(np.arange(len(ids)), np.diff(np.r_[starts, len(doc)]))
    act_g = g
    done_g = np.empty_like(g)
    for done in range(max_iter or _MOST_PASSES):
        pairs = count[act_rows], beta[act_rows], act_starts, act_local, alpha
        if max_iter is None and done >= _PLAIN_PASSES:
            act_g = _leap(act_g, *pairs)
        new_g = _pass(act_g, *pairs)
        change = np.abs(new_g - act_g).max(axis=1) / new_g.sum(axis=1)
        act_g = new_g
        conv = change < tol
        if conv.any():
            done_g[act_pos[conv]] = act_g[conv]
            keep = ~conv
            if not keep.any():
                break
            lengths = np.diff(np.r_[act_starts, len(act_rows)])
            act_rows = act_rows[np.repeat(keep, lengths)]
            act_pos = act_pos[keep]
            act_g = act_g[keep]
            new_len = lengths[keep]
            act_starts = np.r_[0, np.cumsum(new_len)[:-1]]
            act_local = np.repeat(np.arange(len(new_len)), new_len)
    else:
        if max_iter is None:
            raise RuntimeError(f"no convergence within {_MOST_PASSES} passes; set max_iter to accept the values of a fixed number")
        done_g[act_pos] = act_g
    gamma[ids] = done_g
    topics = gamma / gamma.sum(axis=1, keepdims=True)
    if with_bound:
        bound[ids] = _bound(doc, count, beta, gamma, ids, starts, alpha, k)
    return topics, n_tok, bound


def _bound(doc, count, beta, gamma, ids, starts, alpha, k):
    """Variational lower bound of each record with pairs, at ``gamma``."""
    g = gamma[ids]
    s = g.sum(axis=1)
    elog = digamma(g) - digamma(s)[:, None]
    local = np.repeat(np.arange(len(ids)), np.diff(np.r_[starts, len(doc)]))
    e = np.exp(elog)
    phi = beta * e[local]
    phi /= phi.sum(axis=1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        inner = np.where(phi > 0, phi * (elog[local] + np.log(np.where(beta > 0, beta, 1.0)) - np.log(np.where(phi > 0, phi, 1.0))), 0.0)
    words = _segment_sum(count * inner.sum(axis=1), starts)
    head = lgamma(np.array([k * alpha]))[0] - k * lgamma(np.array([alpha]))[0] - lgamma(s)
    doc_part = (lgamma(g) + (alpha - g) * elog).sum(axis=1)
    return head + doc_part + words


def compat_inference(
    doc: np.ndarray,
    count: np.ndarray,
    weight: np.ndarray,
    n_docs: int,
    alpha: float,
    k: int,
    max_passes: int | None = None,
    tol: float = 1e-6,
    max_cells: int = 4_000_000,
):
    """Compatibility inference; returns (gamma (n_docs, K), passes (n_docs,)).

    ``weight`` holds the raw topic-term counts of each pair (zero where the
    model has no weight).  Records are processed in groups of similar length,
    padded to a (records, buckets, K) block, and advanced bucket by bucket in
    lock step.
    """
    gamma_out = np.full((n_docs, k), 1.0 / k)
    passes_out = np.zeros(n_docs, dtype=np.int32)
    if n_docs == 0:
        return gamma_out, passes_out
    lengths = np.bincount(doc, minlength=n_docs) if len(doc) else np.zeros(n_docs, dtype=np.int64)
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    order = np.argsort(lengths, kind="stable")
    i = 0
    while i < n_docs:
        t_max = max(int(lengths[order[i]]), 1)
        j = i
        while j < n_docs and max(int(lengths[order[j]]), 1) * (j - i + 1) * k <= max_cells:
            t_max = max(t_max, int(lengths[order[j]]))
            j += 1
        j = max(j, i + 1)
        group = order[i:j]
        t_max = max(int(lengths[group].max()), 1)
        g, p = _compat_block(group, starts, lengths, count, weight, t_max, alpha, k, max_passes, tol)
        gamma_out[group] = g
        passes_out[group] = p
        i = j
    return gamma_out, passes_out


def _compat_block(group, starts, lengths, count, weight, t_max, alpha, k, max_passes, tol):
    d = len(group)
    c = np.zeros((d, t_max))
    w = np.zeros((d, t_max, k))
    for r, doc_i in enumerate(group):
        n = lengths[doc_i]
        if n:
            c[r, :n] = count[starts[doc_i] : starts[doc_i] + n]
            w[r, :n] = weight[starts[doc_i] : starts[doc_i] + n]
    present = np.arange(t_max)[None, :] < lengths[group][:, None]
    with np.errstate(all="ignore"):
        logw = np.where(w > 0, np.log(np.where(w > 0, w, 1.0)), 0.0)
        gamma = np.full((d, k), 1.0 / k)
        dig = digamma(gamma)
        phi = np.full((d, t_max, k), 1.0 / k)
        old_l = np.zeros(d)
        active = np.ones(d, dtype=bool)
        passes = np.zeros(d, dtype=np.int32)
        for it in range(1, (max_passes or _MOST_PASSES) + 1):
            passes[active] = it
            for t in range(t_max):
                m = active & present[:, t]
                if not m.any():
                    continue
                lp = np.where(w[m, t] > 0, dig[m] + logw[m, t], dig[m] - 100.0)
                top = lp.max(axis=1, keepdims=True)
                lse = top + np.log(np.exp(lp - top).sum(axis=1, keepdims=True))
                new_phi = np.exp(lp - lse)
                gamma[m] = gamma[m] + c[m, t][:, None] * (new_phi - phi[m, t])
                phi[m, t] = new_phi
                dig[m] = digamma(gamma[m])
            lik = _compat_likelihood(gamma, phi, w, logw, c, present, alpha, k)
            if it != 1:
                conv = (old_l - lik) / old_l
                old_l = lik
                active = active & (conv > tol)
            if not active.any():
                break
        else:
            if max_passes is None:
                raise RuntimeError(f"no convergence within {_MOST_PASSES} passes; set max_iter to accept the values of a fixed number")
    return gamma, passes


def _compat_likelihood(gamma, phi, w, logw, c, present, alpha, k):
    dig = digamma(gamma)
    s = gamma.sum(axis=1)
    digsum = digamma(s)
    # The constant term wraps everything in one log-gamma, as the older code does.
    lik = lgamma(alpha * k - k * lgamma(np.array([alpha]), True)[0] - lgamma(s, True), True)
    e = dig - digsum[:, None]
    lik = lik + ((alpha - 1.0) * e + lgamma(gamma, True) - (gamma - 1.0) * e).sum(axis=1)
    use = (w > 0) & (phi > 0) & present[:, :, None]
    logphi = np.log(np.where(phi > 0, phi, 1.0))
    terms = np.where(use, c[:, :, None] * phi * (e[:, None, :] - logphi + logw), 0.0)
    return lik + terms.sum(axis=(1, 2))
