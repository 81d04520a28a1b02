"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

_FUNCTION_WORDS = "the of and to a in is that it for was on with".split()
_SYLLABLES = "ka lo mi ré tu ven sor bä ni pel dra gos".split()
_WORDS = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_WEIGHTS = list(accumulate(1 / (rank + 20) for rank in range(len(_WORDS))))

# Column names that operators also use internally.
CONFLICTING_COLUMNS = "key row node size count score spans ids words term form stand_ins sanitised lot start kept a.b".split()


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    content_words = rng.choices(_WORDS, cum_weights=_WEIGHTS, k=count)
    return [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else word
        for word in content_words
    ]


def generate_prose(seed: object, count: int = 120) -> str:
    """Generate ``count`` random words, grouped into ten-word sentences."""
    sampled_words = words(seed, count)
    return " ".join(
        " ".join(sampled_words[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    )


EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "word"),
    (
        9005,
        "It's  they'LL 've \u00a0\u3000x\n\n 日本語 😀😀 \ufeff1½ K\u212aİ <|endoftext|><|endoftext|> end ",
    ),
    (9006, generate_prose("long", 40_000)),
    (9007, "x" * 70_000),
    (9008, generate_prose("twice")),
    (9008, generate_prose("twice")),
    (9009, generate_prose("one text")),
    (9009, generate_prose("another text")),
    (None, generate_prose("no id")),
    (-5, "\x00 nul \x7f"),
]


def documents(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .select("*", *(F.lit(n).alias(n) for n in CONFLICTING_COLUMNS))
    )


def assert_no_python_udfs(df: DataFrame, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Pandas", "InArrow"))
