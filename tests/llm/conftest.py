import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    """``n`` made-up words."""
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghiklmnoprstuvw") for _ in range(r.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="session")
def corpus(spark):
    """A function that makes a table of documents from texts, or from rows of id, text, language and source."""

    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t, "xx", "a") for i, t in enumerate(texts)]
        rows = [(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in rows]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build


#: No text, white space only, one word, a repeated row, a very long text.
ODD = [(1, None, None, None), (2, "", "xx", ""), (3, " \n\t ", "xx", "a"), (4, "word", "xx", "a"), (4, "word", "xx", "a"),
       (5, "é" * 3000, "xx", "b"), (6, " ".join(words(1, 30_000)), "xx", "b"), (None, "no id here", "xx", "c")]
