"""Validation of training rows: every delivered row is either usable or has one reason."""
from streamlearn.functions.vectors import assemble_features
from streamlearn.operators.labeled import labeled_point_rejects, labeled_points
from streamlearn.sources.tables import LABELED_COUNTS

# Made-up rows, one per kind of defect.
NAN, INF = float("nan"), float("inf")
GOOD = [1.0] * 12


def row(rid, label, features=None, sparse=None):
    return (rid, 0, None, None, "gw", label, features, sparse, None)


CASES = [
    row(1, 0.0, GOOD),
    row(2, None, GOOD),
    row(3, 1.0),
    row(4, 1.0, [1.0] * 11),
    row(5, 1.0, None, (14, [0, 2], [1.0, 2.0])),
    row(6, 1.0, None, (12, [3, 3], [1.0, 2.0])),
    row(7, 1.0, [1.0] * 11 + [NAN]),
    row(8, 1.0, [1.0] * 11 + [None]),
    row(9, 1.0, [1.0] * 11 + [INF]),
    row(10, 1.0, [1.0] * 11 + [-1.0]),
    row(11, 1.0, [1.0] * 11 + [-0.0]),
    row(12, 2.0, None, (12, [0, 11], [5.0, 7.0])),
]
EXPECTED = {2: "null_label", 3: "no_vector", 4: "bad_length", 5: "bad_length", 6: "bad_length",
            7: "bad_value", 8: "bad_value", 9: "bad_value", 10: "negative"}


def test_reasons_and_usable_rows(spark):
    df = spark.createDataFrame(CASES, LABELED_COUNTS)
    rejects = {r.row_id: r.reason for r in labeled_point_rejects(df, 12).collect()}
    assert rejects == EXPECTED
    usable = {r.row_id: r for r in labeled_points(df, 12).collect()}
    assert set(usable) == {1, 11, 12}
    assert usable[12].features_dense == [5.0] + [0.0] * 10 + [7.0]
    assert str(usable[11].features_dense[-1]) == "0.0"


def test_tokens_allow_negatives(spark):
    df = spark.createDataFrame(CASES, LABELED_COUNTS)
    usable = {r.row_id for r in labeled_points(df, 12, allow_negative=True).collect()}
    assert usable == {1, 10, 11, 12}


def test_assemble_features(spark):
    df = spark.createDataFrame([(1, 2.5, 3)], "a int, b double, c long")
    assert df.select(assemble_features("a", "b", "c").alias("v")).first().v == [1.0, 2.5, 3.0]

