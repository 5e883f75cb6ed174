"""Small dense kernels that run inside Spark tasks.

Everything here works on model-sized matrices (k patterns by d features) or on
one Arrow batch of customer rows at a time. Spark partitions the rows and sums
the per-batch statistics; these helpers never see a whole table.

* ``nnls_gram``: exact non-negative least squares for many right-hand sides that
  share one Gram matrix, by block principal pivoting (Kim and Park, 2011).
* ``w_step`` / ``h_step``: the two halves of alternating NNLS for NMF.
* ``nndsvda_start`` / ``random_start``: starting patterns (Boutsidis and
  Gallopoulos, 2008, with zeros filled by the mean of X).
* ``assignment``: minimum-cost one-to-one matching (Kuhn-Munkres).
"""

from __future__ import annotations

import itertools

import numpy as np

# Numerical floor for "strictly negative" in the pivoting rules.
_EPS = 1e-12

# Multiplications in one matrix product over rows. Larger products would start threads
# in every task, which then wait for each other's cores.
PRODUCT_SIZE = 250_000
# Up to so many columns get a system each; more are solved by the factors of their sets.
FEW_COLUMNS = 256
# Rows that must share a passive set to be solved by one matrix product.
SHARED_SET = 200
# How often a row may change its passive set by its signs before it is solved alone.
SET_CHANGES = 5


def _solve_grouped(G, B, P, cols, X, Y):
    """Fill X and Y for ``cols`` one passive set at a time (robust to
    singular sub-systems through least squares)."""
    k = G.shape[0]
    weights = 1 << np.arange(k, dtype=np.int64)
    codes = (P[:, cols].T.astype(np.int64) * weights).sum(axis=1)
    for code in np.unique(codes):
        sel = cols[codes == code]
        free = ((int(code) >> np.arange(k)) & 1).astype(bool)
        if not free.any():
            X[:, sel] = 0.0
            Y[:, sel] = -B[:, sel]
            continue
        Gff = G[np.ix_(free, free)]
        Bf = B[free][:, sel]
        try:
            xf = np.linalg.solve(Gff, Bf)
            if not np.all(np.isfinite(xf)):
                raise np.linalg.LinAlgError
        except np.linalg.LinAlgError:
            xf = np.linalg.lstsq(Gff, Bf, rcond=None)[0]
        X[:, sel] = 0.0
        X[np.ix_(free, sel)] = xf
        Y[:, sel] = G[:, free] @ xf - B[:, sel]
        Y[np.ix_(free, sel)] = 0.0


def _passive_factors(G, free):
    """Cholesky factors of G restricted to each passive set (rows of ``free``), padded
    with the identity: entry (i, j) holds one number per set. Also tells which sets are
    too close to singular for it."""
    one = np.eye(len(G))
    A = np.where(free[:, :, None] & free[:, None, :], G, one)
    floor = _EPS * max(1.0, float(G.diagonal().max()))
    weak = np.zeros(len(free), dtype=bool)
    try:
        L = np.linalg.cholesky(A)
    except np.linalg.LinAlgError:
        weak = ~(np.linalg.eigvalsh(A)[:, 0] > floor)
        A[weak] = one
        L = np.linalg.cholesky(A)
    weak |= ~(np.einsum("sii->si", L).min(axis=1) ** 2 > floor)
    return np.ascontiguousarray(L.transpose(1, 2, 0)), weak


def _solve_few(G, B, P, cols, X, Y):
    """``_solve_columns`` for few columns, with a k x k system for each.

    All columns are solved in one batched call: column c solves G restricted
    to its passive set, padded with the identity on the other coordinates.
    A singular restriction falls back to the grouped least-squares path."""
    k = G.shape[0]
    f = P[:, cols].T.astype(float)
    A = G[None, :, :] * f[:, :, None] * f[:, None, :] + np.eye(k)[None, :, :] * (1.0 - f)[:, :, None]
    b = B[:, cols].T * f
    try:
        x = np.linalg.solve(A, b[:, :, None])[:, :, 0]
        if not np.all(np.isfinite(x)):
            raise np.linalg.LinAlgError
        cond_ok = np.all(np.abs(x) < 1e12)
    except np.linalg.LinAlgError:
        cond_ok = False
    if not cond_ok:
        _solve_grouped(G, B, P, cols, X, Y)
        return
    x = x * f
    X[:, cols] = x.T
    Yc = G @ x.T - B[:, cols]
    Yc[P[:, cols]] = 0.0
    Y[:, cols] = Yc


def _solve_columns(G, B, P, cols, X, Y):
    """Fill X and Y for the given columns from passive sets P (k x m).

    Each passive set is factored once. Substitution then runs over all columns at
    once, element by element, so it needs a few rows of numbers as long as ``cols`` and
    no column affects another. Nearly singular sets take the grouped path."""
    if len(cols) <= FEW_COLUMNS:
        _solve_few(G, B, P, cols, X, Y)
        return
    k = G.shape[0]
    free, b = P.take(cols, axis=1), B.take(cols, axis=1)
    _codes, first, at = np.unique((1 << np.arange(k, dtype=np.int64)) @ free, return_index=True, return_inverse=True)
    L, weak = _passive_factors(G, free[:, first].T)
    x = b * free
    for i in range(k):
        for j in range(i):
            x[i] -= L[i, j].take(at) * x[j]
        x[i] /= L[i, i].take(at)
    for i in reversed(range(k)):
        for j in range(i + 1, k):
            x[i] -= L[j, i].take(at) * x[j]
        x[i] /= L[i, i].take(at)
    X[:, cols] = x
    Y[:, cols] = np.where(free, 0.0, G @ x - b)
    if weak.any():
        _solve_grouped(G, B, P, cols[weak[at]], X, Y)


def _active_set(G, b, tol):
    """One column by the active-set method. Every pass lowers the objective, so it
    ends whatever the patterns, also where two of them are almost the same."""
    k = len(b)
    x, free, best = np.zeros(k), np.zeros(k, bool), 0.0
    while not free.all():
        slope = np.where(free, -np.inf, b - G @ x)
        enters = int(slope.argmax())
        if slope[enters] <= tol:
            break
        trial, active = x.copy(), free.copy()
        active[enters] = True
        while active.any():
            goal = np.zeros(k)
            goal[active] = np.linalg.lstsq(G[np.ix_(active, active)], b[active], rcond=None)[0]
            low = active & (goal <= 0)
            if not low.any():
                trial = goal
                break
            step = (trial[low] / np.maximum(trial[low] - goal[low], 1e-300)).min()
            trial = np.maximum(trial + step * (goal - trial), 0.0)
            active &= ~(low & (trial <= 1e-14 * max(1.0, trial.max())))
            trial[~active] = 0.0
            if step == 0 and low.sum() and (active & low).all():
                break
        value = 0.5 * trial @ G @ trial - b @ trial
        if not value < best:
            break
        x, free, best = trial, active, value
    return x


def nnls_gram(G, B, passive=None, max_rounds=None):
    """Minimise 0.5 x'Gx - b'x subject to x >= 0 for every column b of B.

    G is k x k symmetric positive semi-definite and B is k x m. This is the
    normal-equation form of min ||a - x'H|| with G = HH' and b = Ha, so one
    call solves every row of a batch against the same patterns. Columns that
    share a passive set share one factorisation, but no column's values affect
    another's result. Columns with an infinite or undefined value get zeros.
    """
    G = np.asarray(G, dtype=float)
    B = np.asarray(B, dtype=float)
    k, m = B.shape
    X = np.zeros((k, m))
    if m == 0 or k == 0:
        return X
    finite = np.isfinite(B).all(axis=0)
    if not finite.all():
        X[:, finite] = nnls_gram(G, B[:, finite], None if passive is None else np.asarray(passive, bool)[:, finite], max_rounds)
        return X
    Y = np.zeros((k, m))
    tol = _EPS * np.maximum(max(1.0, float(np.abs(G).max())), np.abs(B).max(axis=0))
    P = np.ones((k, m), dtype=bool) if passive is None else np.asarray(passive, bool).copy()
    alpha = np.full(m, 3)
    beta = np.full(m, k + 1)
    all_cols = np.arange(m)
    _solve_columns(G, B, P, all_cols, X, Y)
    rounds = max_rounds or (10 * k + 20)
    open_cols = all_cols
    for left in range(rounds, -1, -1):
        value = np.where(P.take(open_cols, axis=1), X.take(open_cols, axis=1), Y.take(open_cols, axis=1))
        infeasible = value < -tol[open_cols]
        count = infeasible.sum(axis=0)
        todo = count > 0
        open_cols, flip, count = open_cols[todo], infeasible[:, todo], count[todo]
        if not len(open_cols) or not left:
            break
        better = count < beta[open_cols]
        beta[open_cols[better]] = count[better]
        alpha[open_cols[better]] = 3
        backup = ~better & (alpha[open_cols] >= 1)
        alpha[open_cols[backup]] -= 1
        single = np.flatnonzero(~better & ~backup)
        if len(single):
            last = k - 1 - np.argmax(flip[::-1][:, single], axis=0)
            flip[:, single] = False
            flip[last, single] = True
        P[:, open_cols] ^= flip
        _solve_columns(G, B, P, open_cols, X, Y)
    for j in open_cols:
        X[:, j] = _active_set(G, B[:, j], tol[j])
    np.maximum(X, 0.0, out=X)
    return X


def _parts(n, H):
    """Slices that cover ``n`` rows, each with few enough for one product with ``H``. What
    is computed for a slice also stays small beside the rows."""
    step = max(1, PRODUCT_SIZE // max(1, len(H) * max(H.shape)))
    return (slice(at, at + step) for at in range(0, n, step))


def nnls_rows(X, H, W_prev=None):
    """Non-negative weights W (n x k) minimising ||X - WH|| row by row."""
    X, H = np.asarray(X, dtype=float), np.asarray(H, dtype=float)
    G = H @ H.T
    W = np.empty((len(X), len(H)))
    for part in _parts(len(X), H):
        passive = None if W_prev is None else (np.asarray(W_prev[part]).T > 0)
        W[part] = nnls_gram(G, H @ X[part].T, passive).T
    return W


def w_step(X, H, W_prev=None):
    """One W half-step: exact NNLS weights, the squared residual and the sums
    the H half-step needs (W'W, W'X)."""
    W = nnls_rows(X, H, W_prev)
    r2, WtW, WtX = 0.0, 0.0, 0.0
    for part in _parts(len(X), H):
        w, x = W[part], X[part]
        R = x - w @ H
        r2 += float(np.sum(R * R))
        WtW, WtX = WtW + w.T @ w, WtX + w.T @ x
    return W, r2, WtW, WtX


def _set_weights(H, G, free):
    """The matrix that gives, for a row of X, the weights of the patterns ``free`` and the
    slopes of the others. None if the patterns are too much alike for it."""
    T = -H
    if free.any():
        Gff = G[np.ix_(free, free)]
        if not np.linalg.cond(Gff) < 1e8:
            return None
        T[free] = np.linalg.solve(Gff, H[free])
        T[~free] += G[np.ix_(~free, free)] @ T[free]
    return T


def warm_w_step(X, H, sets, squares=None):
    """``w_step`` without the weights, for rows whose passive sets under earlier patterns
    are known: ``sets`` has one number per row, with a bit for each pattern in use, and
    ``squares`` the sum x'x over the rows x of each common set. Both are brought up to date;
    ``squares`` starts empty.

    In a common set the weights are one matrix times the row, so all sums follow from x'x.
    Its rows are only read to see whether they stay; those that don't are tried in the set
    that their signs point to. The few left over are solved by pivoting."""
    k, d = H.shape
    G, bits = H @ H.T, np.arange(k)
    tol = _EPS * max(1.0, float(np.abs(G).max()))
    squares = {} if squares is None else squares
    before = dict(squares)
    squares.clear()
    common, rest = {}, []
    order = np.argsort(sets, kind="stable")
    for turn in range(SET_CHANGES + 1):
        present, starts = np.unique(sets[order], return_index=True)
        moved = [order[:0]]
        for one, start, end in zip(present.tolist(), starts, [*starts[1:], len(order)]):
            if one not in common:
                T = _set_weights(H, G, (one >> bits & 1).astype(bool)) if end - start >= SHARED_SET else None
                if T is None:
                    rest.append(order[start:end])
                    continue
                common[one] = T
                squares[one] = before[one] if turn == 0 and one in before else np.zeros((d, d))
            T, xx, counted = common[one], squares[one], turn == 0 and one in before
            for part in _parts(end - start, H):
                rows = order[start:end][part]
                x = X.take(rows, axis=0)
                wrong = ~(T @ x.T >= -tol)
                leaves = wrong.any(axis=0)
                if leaves.any():
                    moved.append(rows[leaves])
                    sets[moved[-1]] = one ^ (1 << bits) @ wrong[:, leaves]
                    x = x[leaves if counted else ~leaves]
                elif counted:
                    continue
                xx += -(x.T @ x) if counted else x.T @ x
        order = np.concatenate(moved)
        if not len(order):
            break
        order = order[np.argsort(sets[order], kind="stable")]
    rest = np.sort(np.concatenate([order, *rest]))

    r2, WtW, WtX = 0.0, np.zeros((k, k)), np.zeros(H.shape)
    for one, T in common.items():
        T = T * (one >> bits & 1)[:, None]
        left = np.eye(d) - H.T @ T  # what the patterns leave of a row
        r2 += float(np.sum(left @ squares[one] * left))
        WtX += T @ squares[one]
        WtW += T @ squares[one] @ T.T
    for part in _parts(len(rest), H):
        rows = rest[part]
        x = X[rows]
        W = nnls_gram(G, H @ x.T, (sets[rows] >> bits[:, None] & 1).astype(bool)).T
        R = x - W @ H
        r2 += float(np.sum(R * R))
        WtW += W.T @ W
        WtX += W.T @ x
        sets[rows] = now = (W > 0) @ (1 << bits)
        for one in squares.keys() & set(now.tolist()):
            joined = x[now == one]
            squares[one] += joined.T @ joined
    return r2, WtW, WtX


def h_step(WtW, WtX, H_prev, X_mean):
    """One H half-step from the summed statistics; a pattern that collapsed to
    zero is restarted from the mean level of X so it can pick up data again."""
    passive = None if H_prev is None else (np.asarray(H_prev) > 0)
    H = nnls_gram(WtW, WtX, passive)
    dead = ~(H > 0).any(axis=1)
    if dead.any():
        H[dead] = max(X_mean, 1e-6)
    return H


def eigen_components(XtX, k):
    """Top-k singular values and right singular vectors of X from X'X
    (zero-padded when k exceeds the rank of the problem)."""
    d = XtX.shape[0]
    vals, vecs = np.linalg.eigh(XtX)
    order = np.argsort(vals)[::-1][:k]
    S = np.sqrt(np.clip(vals[order], 0.0, None))
    V = vecs[:, order]
    if V.shape[1] < k:
        V = np.hstack([V, np.zeros((d, k - V.shape[1]))])
        S = np.concatenate([S, np.zeros(k - S.shape[0])])
    return S, V


def nndsvda_from_parts(S, V, up, un, x_mean):
    """NNDSVDa starting patterns from the singular triplets of X: for each
    component keep the larger of its positive and negative parts; zeros are
    filled with the mean of X. ``up``/``un`` are the norms of the positive and
    negative parts of the left vectors u_j = X v_j / s_j."""
    d, k = V.shape
    H = np.zeros((k, d))
    for j in range(k):
        y = V[:, j]
        if j == 0:
            H[0] = np.sqrt(S[0]) * np.abs(y)
            continue
        yp, yn = np.maximum(y, 0), np.abs(np.minimum(y, 0))
        ypn, ynn = np.linalg.norm(yp), np.linalg.norm(yn)
        mp, mn = up[j] * ypn, un[j] * ynn
        if mp > mn and ypn > 0:
            H[j] = np.sqrt(S[j] * mp) * yp / ypn
        elif ynn > 0:
            H[j] = np.sqrt(S[j] * mn) * yn / ynn
    H[H < 1e-6] = 0.0
    H[H == 0] = x_mean
    return H


def nndsvda_start(XtX, x_sum, n, k, row_norm_parts):
    """Starting patterns from the eigen-decomposition of X'X.

    ``row_norm_parts(V, S)`` returns the norms of the positive and negative
    parts of u_j = X v_j / s_j; it is the one pass over the rows this needs.
    """
    d = XtX.shape[0]
    S, V = eigen_components(XtX, k)
    up, un = row_norm_parts(V, S)
    return nndsvda_from_parts(S, V, up, un, x_sum / max(1, n * d))


def left_vector_parts(X, V, S):
    """Norms of the positive and negative parts of u_j = X v_j / s_j."""
    safe = np.where(S > 1e-12, S, 1.0)
    up, un = np.zeros(len(S)), np.zeros(len(S))
    for part in _parts(len(X), V):
        U = (X[part] @ V) / safe
        U[:, S <= 1e-12] = 0.0
        up += (np.maximum(U, 0) ** 2).sum(axis=0)
        un += (np.minimum(U, 0) ** 2).sum(axis=0)
    return np.sqrt(up), np.sqrt(un)


def random_start(x_sum, n, d, k, seed):
    """Seeded random non-negative patterns at the scale of X."""
    mean = x_sum / max(1, n * d)
    rng = np.random.default_rng(int(seed))
    return np.sqrt(max(mean, 0.0) / k) * np.abs(rng.standard_normal((k, d)))


def unit_rows(H):
    """Rows scaled to unit Euclidean length (zero rows stay zero) and the norms."""
    norms = np.linalg.norm(H, axis=1)
    safe = np.where(norms > 0, norms, 1.0)
    return H / safe[:, None], norms


class AnlsState:
    """Progress of one alternating-NNLS fit, driven by per-pass statistics.

    Each pass over the rows solves W for the current H and reports the squared
    residual and the sums W'W and W'X; ``advance`` records the error of the
    current H and computes the next H from those sums alone. The same state
    drives in-memory fits and row-partitioned fits whose sums Spark adds up.
    Convergence: the error's improvement relative to the first error falls
    below ``tol``, or ``max_iter`` passes were made. The H with the lowest
    error seen is kept, with that error (the exact NNLS residual for it).
    """

    def __init__(self, H, x_mean, max_iter=500, tol=1e-4):
        self.H = np.asarray(H, dtype=float)
        self.x_mean = x_mean
        self.max_iter = max_iter
        self.tol = tol
        self.first = None
        self.prev = None
        self.best_H = self.H.copy()
        self.best_err = None
        self.n_iter = 0
        self.done = False

    def advance(self, r2, WtW, WtX):
        err = float(np.sqrt(max(r2, 0.0)))
        self.n_iter += 1
        if self.best_err is None or err <= self.best_err:
            self.best_H, self.best_err = self.H.copy(), err
        if self.first is None:
            self.first = err
        elif self.first <= 0 or (self.prev - err) / self.first < self.tol:
            self.done = True
        self.prev = err
        if self.n_iter >= self.max_iter:
            self.done = True
        if not self.done:
            self.H = h_step(WtW, WtX, self.H, self.x_mean)

    def result(self):
        """(H with unit rows, error, n_iter)."""
        return unit_rows(self.best_H)[0], float(self.best_err), self.n_iter


def start_patterns(X, k, init="nndsvda", seed=0):
    X = np.asarray(X, dtype=float)
    n, d = X.shape
    x_sum = float(X.sum())
    if init == "random":
        return random_start(x_sum, n, d, k, seed)
    return nndsvda_start(X.T @ X, x_sum, n, k, lambda V, S: left_vector_parts(X, V, S))


def fit_nmf(X, k, init="nndsvda", seed=0, max_iter=500, tol=1e-4):
    """Alternating-NNLS NMF of an in-memory block X (n x d).

    Returns (H with unit rows, error, n_iter). The error is the exact NNLS
    residual ||X - WH|| for the returned H, so anyone holding X and H can
    recompute it.
    """
    X = np.asarray(X, dtype=float)
    n, d = X.shape
    state = AnlsState(start_patterns(X, k, init, seed), float(X.sum()) / max(1, n * d), max_iter, tol)
    sets = np.full(n, (1 << k) - 1, dtype=np.min_scalar_type((1 << k) - 1))
    squares: dict = {}
    while not state.done:
        state.advance(*warm_w_step(X, state.H, sets, squares))
    return state.result()


def cosine_matrix(A, B):
    """Cosine of every row of A with every row of B; a zero row scores 0."""
    A = np.asarray(A, float)
    B = np.asarray(B, float)
    na = np.linalg.norm(A, axis=1)
    nb = np.linalg.norm(B, axis=1)
    dots = A @ B.T
    denom = np.outer(na, nb)
    return np.where(denom > 0, dots / np.where(denom > 0, denom, 1.0), 0.0)


def assignment(cost):
    """Minimum-cost perfect matching of a square cost matrix (Kuhn-Munkres with
    potentials, O(n^3)). Returns col_of_row."""
    cost = np.asarray(cost, dtype=float)
    n = cost.shape[0]
    INF = float("inf")
    u = [0.0] * (n + 1)
    v = [0.0] * (n + 1)
    p = [0] * (n + 1)
    way = [0] * (n + 1)
    for i in range(1, n + 1):
        p[0] = i
        j0 = 0
        minv = [INF] * (n + 1)
        used = [False] * (n + 1)
        while True:
            used[j0] = True
            i0 = p[j0]
            delta = INF
            j1 = 0
            for j in range(1, n + 1):
                if not used[j]:
                    cur = cost[i0 - 1][j - 1] - u[i0] - v[j]
                    if cur < minv[j]:
                        minv[j] = cur
                        way[j] = j0
                    if minv[j] < delta:
                        delta = minv[j]
                        j1 = j
            for j in range(n + 1):
                if used[j]:
                    u[p[j]] += delta
                    v[j] -= delta
                else:
                    minv[j] -= delta
            j0 = j1
            if p[j0] == 0:
                break
        while True:
            j1 = way[j0]
            p[j0] = p[j1]
            j0 = j1
            if j0 == 0:
                break
    col_of_row = [0] * n
    for j in range(1, n + 1):
        if p[j]:
            col_of_row[p[j] - 1] = j - 1
    return col_of_row


def assignment_brute_force(cost):
    """Exhaustive minimum-cost matching, for checking ``assignment``."""
    cost = np.asarray(cost, dtype=float)
    n = cost.shape[0]
    best = None
    for perm in itertools.permutations(range(n)):
        total = sum(cost[i][perm[i]] for i in range(n))
        if best is None or total < best[0] - 1e-15:
            best = (total, list(perm))
    return best[1]


def match_patterns(sim):
    """Match rows (new patterns) to columns (previous patterns) maximising total
    similarity, padding the smaller side with cost 1. Returns, per new row,
    the previous index or -1 when it was matched to padding."""
    sim = np.asarray(sim, dtype=float)
    kn, ko = sim.shape
    size = max(kn, ko)
    cost = np.ones((size, size))
    cost[:kn, :ko] = 1.0 - sim
    cols = assignment(cost)
    return [c if c < ko else -1 for c in cols[:kn]]


def clipped_projection_residual(X, H):
    """Squared residual of X - max(0, X pinv(H)) H, summed over rows."""
    P = np.linalg.pinv(np.asarray(H, float))
    R = X - np.maximum(X @ P, 0.0) @ H
    return float(np.sum(R * R))
