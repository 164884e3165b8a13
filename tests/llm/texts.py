"""Small invented documents with odd rows, for the tests of the text operators."""

from random import Random

WORDS = "alder birch cedar elm fir hazel juniper larch maple oak pine rowan spruce willow yew".split()


def sentence(seed, n):
    draw = Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice("01234") for _ in range(n))


def documents(spark, rows, **more):
    """A table documents whose other columns have names that the operators use themselves."""
    schema = "doc_id bigint, text string, name string, count bigint, lines array<string>, score double, print bigint"
    return spark.createDataFrame([(i, t, "x", 1, ["y"], 0.5, 7) for i, t in rows], schema)


def odd_rows():
    long = sentence(3, 300_000)  # about 2 MB, several reading blocks
    return [
        (1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "Élan ÉLAN élan"), (7, "élan Élan élan"),
        (8, long), (9, long.upper()), (10, long + " more"), (11, sentence(1, 40)), (12, sentence(1, 40)),
        (12, sentence(1, 40)), (13, sentence(2, 40)), (None, "one"), (None, None), (14, "a\n\nb\x00c   😀"),
    ]
