"""Small tables with odd rows, made up for the tests of the corpus operators."""

import pytest

WORDS = "the and stone river of light walks under old bridge while rain falls on tin roofs".split()


def prose(seed: int, n: int) -> str:
    """Made-up text: ``n`` words picked by a small congruential generator."""
    out, x = [], seed * 7919 + 13
    for _ in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        out.append(WORDS[(x >> 8) % len(WORDS)] + str((x >> 13) % 50))
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and blank texts, copies, odd blanks, non-ASCII text and extra columns."""
    texts = [None, "", " \n\t ", "one", prose(1, 60), prose(1, 60), prose(2, 400), "Éa É b ß 日本 😀",
             "a\u000bb\u000cc\rd\n\ne  f", prose(3, 30) + " x " + prose(3, 30), "w " * 300,
             "same line\nsame line\nother\n \nsame line", prose(4, 12000), "\u0000 nul", "## $$ || %%"]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", i, "x", -1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, "
              "word string, size int")


def texts_of(df):
    return {r["doc_id"]: r["text"] for r in df.select("doc_id", "text").collect()}
