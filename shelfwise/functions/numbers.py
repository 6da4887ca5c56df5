"""SQL expressions for doubles and vectors of doubles."""

RANKING_DECIMALS = 9


def double_literal(value: float) -> str:
    """Build a double literal; SQL would parse a bare ``0.6`` as a decimal."""
    return f"CAST('{float(value)!r}' AS double)"


def is_finite(value: str) -> str:
    """Return true for a finite number, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so one comparison rules out both.
    """
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace non-finite values with null so that aggregates skip them."""
    return f"if({is_finite(value)}, {value}, NULL)"


def round_for_ranking(value: str) -> str:
    """Round off floating-point noise that depends on Spark's summation order.

    Avoids Spark's ``round``, which is slow because it converts every double to a decimal string.
    Large values have no precision at this scale and are returned unchanged.
    """
    scale = f"1e{RANKING_DECIMALS}"
    rounded = f"sign({value}) * floor(abs({value}) * {scale} + 0.5D) / {scale}"
    return f"if(abs({value}) < 1e9, {rounded}, {value})"


def dot(left: str, right: str) -> str:
    """Compute the dot product of two arrays of equal length."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, x) -> total + x)"


def length(vector: str) -> str:
    """Compute the Euclidean (L2) norm."""
    return f"sqrt(aggregate({vector}, 0D, (total, x) -> total + x * x))"


def is_nonzero_vector(vector: str) -> str:
    """Return false for a zero-norm vector, for which cosine similarity is undefined."""
    return f"exists({vector}, x -> x * x > 0)"


def uniform(seed: int, *values: str) -> str:
    """Hash the seed and values to a pseudo-random number in [0, 1).

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    return (
        f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(values)}), 11) / pow(2, 53))"
    )
