"""Column expressions for feature vectors held as ``array<double>``.

Everything here is a plain Spark expression, so it runs inside the JVM on
batch and streaming frames alike and never ships rows to Python.  Training
rows (dense or sparse) are checked by the SQL text built in
:mod:`streamlearn.functions.sqlexpr`.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sqlexpr import finite_vector

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bad_element(x: Column) -> Column:
    """True for an element that is NULL, NaN or infinite."""
    return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(INF))


def has_bad_element(arr: Column | str) -> Column:
    return F.exists(_col(arr), bad_element)


def vector_qualifies(arr: Column | str, size: int, allow_negative: bool = True) -> Column:
    """A standalone vector (request, probe, point) is usable: right length, all finite."""
    if isinstance(arr, str):
        return F.expr(finite_vector(arr, size, allow_negative))
    a = _col(arr)
    ok = a.isNotNull() & (F.size(a) == F.lit(size)) & ~has_bad_element(a)
    if not allow_negative:
        ok = ok & ~F.exists(a, lambda x: x < F.lit(0.0))
    return F.coalesce(ok, F.lit(False))


def assemble_features(*cols: Column | str) -> Column:
    """Pack numeric columns into one ``array<double>`` feature vector, in the given order."""
    return F.array(*[_col(c).cast("double") for c in cols])


def sparse_parts(vector: Column | str, kind: T.DataType) -> tuple[Column, Column, Column]:
    """(length, 1-based positions, values) of a vector, without writing out the zeros of a sparse one.

    ``kind`` is the column's type: a Spark ML vector, a struct of size, indices and values, or an array, whose
    elements all count.
    """
    v = _col(vector)
    if isinstance(kind, T.ArrayType):
        return F.size(v), F.sequence(F.lit(1), F.size(v)), v.cast("array<double>")
    if isinstance(kind, VectorUDT):
        v = F.unwrap_udt(v)
        dense = F.when(v["type"] == 1, F.size(v["values"]))
        every = F.sequence(F.lit(1), F.size(v["values"]))
        return F.coalesce(dense, v["size"]), F.when(dense.isNotNull(), every).otherwise(F.transform(v["indices"], lambda i: i + 1)), v["values"]
    return v["size"], F.transform(v["indices"], lambda i: i + 1), v["values"]
