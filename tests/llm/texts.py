"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Column names that operators also use inside.
SCHEMA = "doc_id long, text string, n long, doc long, cells string, rule string"
WHITE = " \t\n\x0b\x0c\r"


def words(seed: int, n: int, known: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"{draw.choice('bdgklmnprst')}{draw.choice('aeiouéß')}{draw.randrange(known)}" for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, white space, short, very long, repeated, and texts with unusual characters."""
    return [
        None, "", " \n\t ", "One", "one", "four words are here", "a  b\x0bc d  𝔸\x85e", " ".join(words(1, 6000)),
        "same text twice " * 3, "same text twice " * 3, "İ ÄÖ ﬁ <s> ▁ x", "\n\n", "tail space \n next\r\n",
    ]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """The texts under ids from 0, with extra columns of clashing names that are sometimes null."""
    rows = [(i, t, None if i % 3 else i, 7, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
