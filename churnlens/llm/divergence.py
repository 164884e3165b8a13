"""How the word use of each source differs from the rest of its language.

Texts become terms by two byte operations: a translation table lowers the letters A-Z and turns
everything else in ASCII into blanks, and splitting at blanks leaves the terms. Each task sums
up the terms of its documents per language and source, so that only sums are shuffled. The comparison
of two sources is computed from the terms that either of them has: all others have the same
probability and count at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from churnlens.llm.common import stored

#: Probabilities are whole numbers of this part.
UNIT = 1_000_000_000
#: Terms that a task sums up before it hands them on.
HELD = 200_000
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_WIDE = "decimal(38,0)"


def terms(text: bytes) -> Counter[bytes]:
    """How often each run of letters and characters beyond ASCII occurs in a UTF-8 text, with only A-Z lower-cased."""
    return Counter(text.translate(_TERMS).split())


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, term, documents, sources) over all documents; sources holds each source with the term's occurrences there.

    Each language also has a row without a term, which lists all its sources.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = {}

        def handed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (numbers, documents) in held.items():
                columns = [[None, *numbers], [0, *numbers.values()], [0, *map(documents.__getitem__, numbers)]]
                same = [pa.array([name], pa.string()).take(pa.array([0] * len(columns[0]))) for name in (lang, source)]
                values = [pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([*same, *values], ["lang", "source", "term", "n", "documents"])
            held.clear()

        size = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(i) for i in range(3))):
                found = terms(text.as_buffer().to_pybytes())
                numbers, documents = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                size -= len(numbers)
                numbers.update(found)
                documents.update(found.keys())
                size += len(numbers)
                if size > HELD:
                    yield from handed_on()
                    size = 0
        yield from handed_on()

    text = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")]
    found = docs.select(*text).mapInArrow(each, "lang string, source string, term string, n bigint, documents bigint")
    # Both sums need the rows of a term together, so they are shuffled once. The lists are as long as a language has sources.
    return (
        found.repartition("lang", "term").groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")).groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources"))
    )


def _probability(n: Column, total: Column, kept: Column) -> Column:
    """The share of a term with add-one smoothing, in parts of UNIT and at least 1."""
    return F.call_function("div", (n + 1).cast(_WIDE) * UNIT, total + kept) + 1


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the term frequencies of each source with those of the other sources and of all its language.

    Only terms in at least ``least_documents`` documents of the language count; documents are rows.
    A term's probability p in a group is 1 + floor(10^9 (n + 1) / (N + V)), with n its occurrences there, N
    those of all V terms. The distance from q is floor((p - q)^2 / q). Returns lang, source, part,
    item, value and rank. In part ``pair``, item is another source of the language and value the sum of
    the distances from it over all terms; in part ``term``, item is one of the ``top_terms`` terms that
    are furthest above the language's probability. Null texts, languages and sources count as empty.
    A source without terms is compared too; where a language has no terms at all, the values are 0.
    """
    counts = stored(term_counts(docs).where((F.col("documents") >= least_documents) | F.col("term").isNull()))
    single = counts.select("lang", "term", F.inline("sources"))
    present = F.count("term")
    groups = single.groupBy("lang", "source").agg(F.sum("n").alias("total"), present.alias("own"))
    langs = counts.groupBy("lang").agg(present.alias("v"), F.sum(_occurrences()).alias("lang_total"))
    groups = stored(
        groups.join(langs, "lang")
        .withColumn("p0", F.when(F.col("v") > 0, _probability(F.lit(0), F.col("total"), F.col("v"))))
    )
    # A row per language. The result has a row for each two sources of it, so their list is small beside that.
    known = groups.where("v > 0").groupBy("lang").agg(
        F.first("v").alias("v"), F.first("lang_total").alias("lang_total"),
        F.map_from_entries(F.collect_list(F.struct("source", F.struct("total", "p0")))).alias("known"),
    )

    def scored(entry: Column) -> Column:
        group = F.col("known")[entry["source"]]
        p = _probability(entry["n"], group["total"], F.col("v"))
        return F.struct(entry["source"].alias("source"), p.alias("p"), group["p0"].alias("p0"))

    terms = stored(counts.where("term IS NOT NULL").join(F.broadcast(known), "lang").select(
        "lang", "term", _probability(_occurrences(), F.col("lang_total"), F.col("v")).alias("q"),
        F.transform("sources", scored).alias("sources"),
    ))
    return _pairs(groups, terms).unionByName(_terms(terms, top_terms))


def _occurrences() -> Column:
    return F.aggregate("sources", F.lit(0).cast("long"), lambda total, entry: total + entry["n"])


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _terms(terms: DataFrame, top: int) -> DataFrame:
    above = terms.select("lang", F.col("term").alias("item"), "q", F.inline("sources")).where("p > q")
    return _ranked(above.withColumn("value", _distance(F.col("p"), F.col("q"))), "term").where(F.col("rank") <= top)


def _pairs(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """The distance of each two sources of a language over all its terms.

    Let every term have the probability p0 of one that doesn't occur, and correct this first by the terms of
    the one source, then by those of the other, and last by those that both have. A source has few distinct
    probabilities, so the first two corrections are made per probability.
    """
    other = groups.select(
        "lang", F.col("source").alias("item"), F.col("p0").alias("q0"), F.col("own").alias("other_own")
    )
    both = groups.join(other, "lang").where("source <> item")
    p, q, p0, q0 = map(F.col, ("p", "q", "p0", "q0"))
    entries = terms.select("lang", "sources", F.inline("sources"))
    equal = entries.groupBy("lang", "source", "p").agg(F.count("*").alias("terms"))
    mine = (
        equal.join(both, ["lang", "source"]).groupBy("lang", "source", "item")
        .agg(F.sum(F.col("terms") * _distance(p, q0)).alias("mine"))
    )
    theirs = (
        equal.select("lang", F.col("source").alias("item"), F.col("p").alias("q"), "terms").join(both, ["lang", "item"])
        .groupBy("lang", "source", "item").agg(F.sum(F.col("terms") * _distance(p0, q)).alias("theirs"))
    )
    shared = (
        entries.select("lang", "source", "p", "p0", F.inline("sources").alias("item", "q", "q0")).where("source <> item")
        .groupBy("lang", "source", "item")
        .agg(F.sum(_distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0)).alias("shared"))
    )
    key = ["lang", "source", "item"]
    whole = both.join(mine, key, "left").join(theirs, key, "left").join(shared, key, "left").fillna(0, ["mine", "theirs", "shared"])
    neither = (F.col("v") - F.col("own") - F.col("other_own")) * F.coalesce(_distance(p0, q0), F.lit(0))
    return _ranked(whole.withColumn("value", F.col("mine") + F.col("theirs") + F.col("shared") + neither), "pair")
