"""Small documents that the tests build, with the odd rows every operator must take."""

from __future__ import annotations

import random

import pytest

from tidemark.llm.tables import ship_package

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


def passage(seed: int, words: int) -> str:
    """Made-up prose: the same for the same seed."""
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choice("abcdeilmnorstu") for _ in range(chosen.randint(2, 8))) for _ in range(words))


def edited(text: str, every: int) -> str:
    """The text with one word in ``every`` replaced."""
    return " ".join("edit" if i % every == every // 2 else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Texts of made-up prose with copies, near copies, nulls, blanks and repeated rows.

    The columns size and shard clash with names that operators add.
    """
    texts = [passage(i, 40 + 7 * i) for i in range(30)]
    texts += [texts[3]] * 5 + [edited(texts[9], 60), edited(texts[9], 45), edited(texts[20], 100)]
    texts += [None, "", "  \n\t ", "one", "one two", "One TWO", "a\nb\na\n\nb", "é Ж 漢字  x", passage(99, 5000)]
    out = [(i, t, "en", None if i % 11 == 0 else f"s{i % 4}", len(t or ""), "x", None) for i, t in enumerate(texts)]
    return out + [out[5], out[5], (None, texts[3], None, None, None, None, None), (None, None, None, "", None, None, None)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    ship_package(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def nothing(spark):
    ship_package(spark)
    return spark.createDataFrame([], SCHEMA)
