"""Dense kernels against brute force and the hand-worked cases."""

from __future__ import annotations

import itertools
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from blendwatch.functions import linalg as L
from blendwatch.operators.factorise import WAITING_ROWS, _packer, _unpacked


def _brute_nnls(G, b):
    k = len(b)
    best = None
    for r in range(k + 1):
        for S in itertools.combinations(range(k), r):
            x = np.zeros(k)
            if S:
                S = list(S)
                xs = np.linalg.lstsq(G[np.ix_(S, S)], b[S], rcond=None)[0]
                if (xs < -1e-12).any():
                    continue
                x[S] = xs
            f = 0.5 * x @ G @ x - b @ x
            if best is None or f < best[0] - 1e-12:
                best = (f, x)
    return best[1]


def test_nnls_matches_enumeration_of_supports():
    rng = np.random.default_rng(1)
    for _ in range(60):
        k = int(rng.integers(1, 6))
        d = int(rng.integers(k, 9))
        H = np.abs(rng.standard_normal((k, d))) * (rng.random((k, d)) > 0.3)
        X = np.abs(rng.standard_normal((15, d)))
        W = L.nnls_rows(X, H)
        G = H @ H.T
        assert (W >= 0).all()
        for i in range(len(X)):
            b = H @ X[i]
            xb = _brute_nnls(G, b)
            f_got = 0.5 * W[i] @ G @ W[i] - b @ W[i]
            f_best = 0.5 * xb @ G @ xb - b @ xb
            assert f_got <= f_best + 1e-9


def test_nnls_worked_example_and_projection():
    H = np.array([[1.0, 1.0, 0.0], [0.0, 1.0, 1.0]])
    x = np.array([[1.0, 0.0, 0.0]])
    W = L.nnls_rows(x, H)
    assert np.allclose(W, [[0.5, 0.0]])
    assert np.linalg.norm(x - W @ H) == pytest.approx(0.707107, abs=1e-6)
    assert np.sqrt(L.clipped_projection_residual(x, H)) == pytest.approx(0.745356, abs=1e-6)


def test_nnls_tolerates_singular_patterns():
    H = np.array([[1.0, 0.0], [1.0, 0.0], [0.0, 0.0]])
    W = L.nnls_rows(np.array([[2.0, 1.0], [0.0, 0.0]]), H)
    assert np.isfinite(W).all() and (W >= 0).all()
    assert np.allclose((W @ H)[0], [2.0, 0.0])


def test_assignment_equals_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(100):
        n = int(rng.integers(1, 7))
        c = rng.random((n, n))
        a = L.assignment(c)
        b = L.assignment_brute_force(c)
        assert sum(c[i][a[i]] for i in range(n)) == pytest.approx(sum(c[i][b[i]] for i in range(n)), abs=1e-12)


def test_matching_beats_greedy_on_worked_example():
    new = np.array([[1.0, 1.0, 0.0], [1.0, 0.0, 0.0]])
    old = np.array([[2.0, 1.0, 0.0], [0.0, 1.0, 0.0]])
    sim = L.cosine_matrix(new, old)
    assert L.match_patterns(sim) == [1, 0]
    assert sim[0, 1] == pytest.approx(0.707107, abs=1e-6)
    assert sim[1, 0] == pytest.approx(0.894427, abs=1e-6)


def test_matching_pads_extra_new_patterns():
    sim = np.array([[0.9], [0.2], [0.5]])
    assert sorted(L.match_patterns(sim)) == [-1, -1, 0]


def test_nmf_invariants_and_planted_recovery():
    rng = np.random.default_rng(3)
    W0 = np.abs(rng.standard_normal((400, 3))) * (rng.random((400, 3)) > 0.5)
    H0 = np.abs(rng.standard_normal((3, 10))) * (rng.random((3, 10)) > 0.5)
    X = W0 @ H0 + 0.001 * rng.random((400, 10))
    H, err, n_iter = L.fit_nmf(X, 3)
    assert (H >= 0).all()
    assert np.allclose(np.linalg.norm(H, axis=1), 1.0)
    W = L.nnls_rows(X, H)
    assert err == pytest.approx(np.linalg.norm(X - W @ H), rel=1e-9)
    s = np.linalg.svd(X, compute_uv=False)
    assert err >= np.sqrt((s[3:] ** 2).sum()) - 1e-9
    assert err <= np.linalg.norm(X)
    sim = L.cosine_matrix(H, H0)
    assert sim.max(axis=1).min() > 0.99
    assert n_iter < 500


def test_error_never_rises_between_iterations():
    rng = np.random.default_rng(4)
    X = np.abs(rng.standard_normal((200, 8)))
    state = L.AnlsState(L.start_patterns(X, 4), float(X.mean()), max_iter=40, tol=0.0)
    errors = []
    while not state.done:
        _w, r2, wtw, wtx = L.w_step(X, state.H)
        errors.append(np.sqrt(r2))
        state.advance(r2, wtw, wtx)
    assert all(b <= a + 1e-9 for a, b in zip(errors, errors[1:]))


def test_random_start_depends_on_seed_and_nndsvda_does_not():
    rng = np.random.default_rng(5)
    X = np.abs(rng.standard_normal((50, 6)))
    assert not np.allclose(L.start_patterns(X, 3, "random", 7), L.start_patterns(X, 3, "random", 44))
    assert np.allclose(L.start_patterns(X, 3, "nndsvda", 7), L.start_patterns(X, 3, "nndsvda", 44))


def _peak_bytes(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_a_fit_needs_little_memory_beside_its_rows():
    X = np.random.default_rng(6).random((100_000, 10))
    assert _peak_bytes(lambda: L.fit_nmf(X, 8, max_iter=2)) < 2 * X.nbytes


def test_weights_need_little_memory_beside_the_rows():
    rng = np.random.default_rng(7)
    X, H = rng.random((100_000, 10)), rng.random((8, 10))
    assert _peak_bytes(lambda: L.nnls_rows(X, H)) < 2 * X.nbytes


def test_known_passive_sets_give_the_same_sums():
    """Patterns change a little between two steps; one pattern comes twice."""
    rng = np.random.default_rng(8)
    X, H = rng.random((3000, 9)), rng.random((4, 9))
    for patterns in (H, np.vstack([H, H[:1]])):
        sets = np.full(len(X), (1 << len(patterns)) - 1, dtype=np.uint8)
        for _ in range(4):
            r2, WtW, WtX = L.warm_w_step(X, patterns, sets)
            W, want, _WtW, _WtX = L.w_step(X, patterns)
            assert r2 == pytest.approx(want, rel=1e-9)
            assert np.allclose(WtX.T @ patterns, X.T @ (W @ patterns)) and np.allclose(patterns.T @ WtW @ patterns, (W @ patterns).T @ (W @ patterns))
            patterns = patterns * rng.uniform(0.9, 1.1, (len(patterns), 1))


def test_few_rows_of_a_fit_are_solved_alone(monkeypatch):
    rng = np.random.default_rng(10)
    X = rng.random((20_000, 4)) @ rng.random((4, 9)) + 0.1 * rng.random((20_000, 9))
    solved, solve = [], L.nnls_gram
    monkeypatch.setattr(L, "nnls_gram", lambda G, B, *rest: solved.append(B.shape[1]) or solve(G, B, *rest))
    H, err, n_iter = L.fit_nmf(X, 4, "random", 7)
    assert n_iter > 5 and sum(solved) < len(X)
    assert err == pytest.approx(np.linalg.norm(X - L.nnls_rows(X, H) @ H), rel=1e-9)


def test_blocks_become_a_matrix_without_further_copies():
    rng = np.random.default_rng(11)
    X, ids = rng.random((60_000, 12)), rng.permutation(60_000)
    parts = np.array_split(np.arange(60_000), 5)
    blocks = pa.table({"d": [12] * 5, "x": [X[p].tobytes() for p in parts], "ids": [[f"c{i:05d}" for i in ids[p]] for p in parts]})
    found = []
    assert _peak_bytes(lambda: found.append(_unpacked(blocks))) < 1.5 * X.nbytes
    assert (found[0] == X[np.argsort(ids)]).all()


def test_few_rows_wait_for_their_block_however_many_groups_there_are():
    groups, at_once, given, packed = 150, 10_000, 0, 0

    def batches():
        nonlocal given
        for _ in range(30):
            assert given - packed <= WAITING_ROWS + at_once
            given += at_once
            n = np.arange(at_once)
            yield pa.RecordBatch.from_pydict({"tenant_id": pa.array([f"t{i % groups}" for i in n]), "customer_id": pa.array([f"c{given + i}" for i in n]),
                                              "features": pa.array(np.column_stack([n, n + 0.5]).tolist())})

    seen = set()
    for block in _packer(["tenant_id"])(batches()):
        seen.update(block.column("ids")[0].as_py())
        packed += len(block.column("ids")[0])
    assert packed == given == len(seen) == 300_000


def test_a_fit_uses_one_core():
    """Every core has a task of its own; further threads would only slow each other down."""
    X = np.random.default_rng(9).random((60_000, 12))
    time.sleep(0.5)  # threads of earlier products come to rest
    everywhere, here = time.process_time(), time.thread_time()
    L.fit_nmf(X, 6, "random", 7, max_iter=20)
    L.w_step(X, X[:6])
    everywhere, here = time.process_time() - everywhere, time.thread_time() - here
    assert everywhere < 1.5 * here
