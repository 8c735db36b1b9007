"""Building model-sized expressions as Spark SQL text.

Scoring and assignment expressions hold one term per (class or cluster,
feature).  Composing them from Column objects costs one round trip to the
JVM per operator; writing them as SQL text and parsing once with
``F.expr`` builds the same expression tree in a single call, which matters
when a stream builds a fresh expression for every micro-batch.
"""

from __future__ import annotations

import math


def dbl(v: float) -> str:
    """A double literal in Spark SQL syntax."""
    v = float(v)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"({v!r}D)"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def element(array_col: str, j: int) -> str:
    """0-based element access that yields NULL past the end instead of failing."""
    return f"get({quote_ident(array_col)}, {j})"


def squared_distance(array_col: str, center: list[float] | tuple[float, ...]) -> str:
    """sum_j (x[j] - c[j])^2 as products, which are cheaper than powers."""
    away = [f"({element(array_col, j)} - {dbl(c)})" for j, c in enumerate(center)]
    return " + ".join(f"{d} * {d}" for d in away)


def dot_plus(array_col: str, weights, bias: float, zero_times_neg_inf_is_zero: bool = True) -> str:
    """bias + sum_j w[j] * x[j]; a -inf weight times a zero count adds nothing."""
    parts = [dbl(bias)]
    for j, w in enumerate(weights):
        w = float(w)
        if w == 0.0:
            continue
        xj = element(array_col, j)
        if math.isinf(w) and w < 0 and zero_times_neg_inf_is_zero:
            parts.append(f"(CASE WHEN {xj} = 0 THEN 0D ELSE {xj} * {dbl(w)} END)")
        else:
            parts.append(f"{xj} * {dbl(w)}")
    return " + ".join(parts)


def _has_bad_element_sql(a: str) -> str:
    """Some element is NULL, NaN or infinite, without a lambda.

    ``array_compact`` drops NULLs; ``array_max`` ranks NaN above everything,
    so it is NaN when any element is, and +inf / -inf show up at the ends.
    """
    return (f"(size(array_compact({a})) < size({a}) OR isnan(array_max({a})) "
            f"OR array_max({a}) = CAST('Infinity' AS DOUBLE) "
            f"OR array_min({a}) = CAST('-Infinity' AS DOUBLE))")


def finite_vector(array_col: str, size: int, allow_negative: bool = True) -> str:
    """Predicate: the array has ``size`` elements, none NULL, NaN or infinite.

    Written with array aggregates rather than a lambda, so it stays inside
    whole-stage code generation.
    """
    a = quote_ident(array_col)
    neg = "" if allow_negative else f" AND NOT array_min({a}) < 0D"
    return (f"coalesce({a} IS NOT NULL AND size({a}) = {int(size)} "
            f"AND NOT {_has_bad_element_sql(a)}{neg}, false)")


def expand_sparse(sparse_col: str, size: int) -> str:
    """Dense form of a sparse (size, indices, values) struct: values at indices, 0 elsewhere."""
    sp = quote_ident(sparse_col)
    parts = [f"CASE WHEN array_contains({sp}.indices, {j}) "
             f"THEN get({sp}.`values`, CAST(array_position({sp}.indices, {j}) - 1 AS INT)) ELSE 0D END"
             for j in range(int(size))]
    return "array(" + ", ".join(parts) + ")"


def row_vector(features_col: str, sparse_col: str, size: int) -> str:
    """The dense vector if present, else the sparse one expanded."""
    f = quote_ident(features_col)
    return f"CASE WHEN {f} IS NOT NULL THEN {f} ELSE {expand_sparse(sparse_col, size)} END"


def sparse_well_formed(sparse_col: str, size: int) -> str:
    """Declared size matches; indices non-NULL, distinct, in range and paired with values."""
    sp = quote_ident(sparse_col)
    return (f"coalesce({sp}.size = {int(size)} AND {sp}.indices IS NOT NULL AND {sp}.`values` IS NOT NULL "
            f"AND size({sp}.indices) = size({sp}.`values`) "
            f"AND size(array_compact({sp}.indices)) = size({sp}.indices) "
            f"AND (size({sp}.indices) = 0 OR (array_min({sp}.indices) >= 0 "
            f"AND array_max({sp}.indices) < {int(size)})) "
            f"AND size(array_distinct({sp}.indices)) = size({sp}.indices), false)")


def reject_reason(label_col: str, features_col: str, sparse_col: str, size: int,
                  allow_negative: bool = False, vector_col: str | None = None) -> str:
    """First failing check of a training row (NULL when usable), as SQL text.

    ``vector_col`` names a column already holding :func:`row_vector`.
    """
    lab, f, sp = quote_ident(label_col), quote_ident(features_col), quote_ident(sparse_col)
    if vector_col is None:
        raise ValueError("reject_reason needs the row vector as a column")
    v = quote_ident(vector_col)
    cases = [
        f"WHEN {lab} IS NULL THEN 'null_label'",
        f"WHEN {f} IS NULL AND {sp} IS NULL THEN 'no_vector'",
        f"WHEN (CASE WHEN {f} IS NOT NULL THEN size({f}) <> {int(size)} "
        f"ELSE NOT {sparse_well_formed(sparse_col, size)} END) THEN 'bad_length'",
        f"WHEN {_has_bad_element_sql(v)} THEN 'bad_value'",
    ]
    if not allow_negative:
        cases.append(f"WHEN array_min({v}) < 0D THEN 'negative'")
    return "CASE " + " ".join(cases) + " END"


def clear_negative_zero(array_col: str, size: int | None = None) -> str:
    """Rewrite -0.0 as 0.0 in an array column (unrolled when the length is known)."""
    if size is None:
        return f"transform({quote_ident(array_col)}, x -> x + 0D)"
    return "array(" + ", ".join(f"{element(array_col, j)} + 0D" for j in range(int(size))) + ")"
