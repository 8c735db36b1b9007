"""Byte spans of text columns: merging them and cutting them out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without_spans(text: Column | str, spans: Column | str) -> Column:
    """The text without the given spans, an array of (start, end) byte offsets in ascending order.

    What is left on either side of a cut is joined with one space. A text without spans stays as
    it is, and one that lies in spans as a whole becomes empty.
    """
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    raw = F.encode(text, "UTF-8")

    def kept(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.element_at(spans, F.greatest(i, F.lit(1)).cast("int"))["end"])
        end = F.when(i == F.size(spans), F.octet_length(text)).otherwise(
            F.element_at(spans, F.least(i + 1, F.size(spans)).cast("int"))["start"])
        return F.trim(F.decode(F.substring(raw, start + 1, end - start), "UTF-8"))

    pieces = F.filter(F.transform(F.sequence(F.lit(0), F.size(spans)), kept), lambda piece: piece != "")
    return F.when(F.size(spans) > 0, F.array_join(pieces, " ")).otherwise(text)


def merged_spans(spans: DataFrame, id_column: str) -> DataFrame:
    """(id, spans): the (start, end) rows of each id as an array in order, with those that touch or overlap merged."""
    kind = "array<struct<start: long, end: long>>"

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["end"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    ordered = F.sort_array(F.collect_list(F.struct("start", "end")))
    return (spans.groupBy(id_column).agg(ordered.alias("spans"))
            .select(id_column, F.aggregate("spans", F.array().cast(kind), add).alias("spans")))
