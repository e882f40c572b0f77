import random

import pytest

WORDS = "river stone lamp quiet orange table under seven walk paper glass morning field little train".split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small texts made up for the tests: nulls, empties, a long text, repeats, near copies and columns
    whose names an operator might use itself."""
    rng = random.Random(4)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(60, 120))).capitalize() + "." for _ in range(12)]
    texts = [None, "", "  \n\t ", "one", "One two", *prose, prose[0], prose[1] + " extra", prose[2] + "\nshared line",
             "shared line\n" + prose[3], "shared line\nshared line", " ".join(rng.choices(WORDS, k=30000)), "é" * 40, "x▁y <0x0A> \x00 日本"]
    rows = [(i, t, ("a", "b", None)[i % 3], "x", i, i % 2, t) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, source string, lang string, n long, node int, line string"
    return spark.createDataFrame(rows, schema).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
