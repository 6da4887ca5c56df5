"""Brute-force reference implementation of the factor model, for checking distributed results."""

import math
from collections import Counter, defaultdict

import numpy as np


def training_triples(ratings):
    return [row[:3] for row in ratings if row[2] is not None and math.isfinite(row[2])]


def vectors_of(factors):
    return {row[0]: np.array(row.features) for row in factors.collect()}


def vectors_by_kind(rows, kind):
    return {row.id: np.array(row.features) for row in rows if row.kind == kind}


def solve_user_factors(ratings, product_factors, reg_param):
    observations = defaultdict(list)
    for user, product, score in ratings:
        observations[user].append((product_factors[product], score))
    user_factors = {}
    for user, pairs in observations.items():
        design, scores = map(np.array, zip(*pairs))
        ridge = reg_param * len(pairs) * np.eye(design.shape[1])
        user_factors[user] = np.linalg.solve(
            design.T @ design + ridge, design.T @ scores
        )
    return user_factors


def solve_product_factors(ratings, user_factors, reg_param):
    return solve_user_factors(
        [(product, user, score) for user, product, score in ratings],
        user_factors,
        reg_param,
    )


def sweeps(ratings, product_factors, reg_param):
    while True:
        user_factors = solve_user_factors(ratings, product_factors, reg_param)
        product_factors = solve_product_factors(ratings, user_factors, reg_param)
        yield user_factors, product_factors


def loss(ratings, user_factors, product_factors, reg_param):
    return sum(
        (score - user_factors[u] @ product_factors[p]) ** 2
        + reg_param
        * (user_factors[u] @ user_factors[u] + product_factors[p] @ product_factors[p])
        for u, p, score in ratings
    )


def rmse(ratings, user_factors, product_factors):
    return math.sqrt(
        np.mean(
            [
                (score - user_factors[u] @ product_factors[p]) ** 2
                for u, p, score in ratings
            ]
        )
    )


def pair_weighted_rmse(ratings, predictions):
    pair_counts = Counter((user, product) for user, product, _ in ratings)
    squared_errors = [
        (score - predictions[user, product]) ** 2 for user, product, score in ratings
    ]
    return math.sqrt(
        np.average(squared_errors, weights=[pair_counts[row[:2]] for row in ratings])
    )


def dot(left, right):
    return math.fsum(left * right)


def cosine(left, right):
    return dot(left, right) / (
        math.sqrt(dot(left, left)) * math.sqrt(dot(right, right))
    )


def ranked(scores, k=None, above=-math.inf):
    """Return the top ``k`` ``(id, score)`` pairs above a threshold, breaking ties by lowest ID."""
    eligible = [(key, score) for key, score in scores.items() if score > above]
    return sorted(eligible, key=lambda entry: (-round(entry[1], 9), entry[0]))[:k]


def assert_same_vectors(actual, expected, tolerance=1e-8):
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        assert (
            np.abs(actual[key] - vector).max()
            <= tolerance * np.linalg.norm(vector) + 1e-15
        )
