"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import table

# Covers null and empty text, whitespace, mixed Unicode scripts, very long text, a duplicate row and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Ünïcödé 文字 \U0001f600 no break space\x00nul\r\nnext  line "),
    (
        6,
        " ".join(
            f"w{index % 5003}" + "\n" * (index % 17 == 0) for index in range(60_000)
        ),
    ),
    (7, "said twice over"),
    (7, "said twice over"),
    (None, "nobody owns this text"),
    (None, None),
    (-8, "x" * 70_000),
]

# Intermediate and output column names used by the operators.
CLASHING_NAMES = (
    "row key digest block bits cuts rank target shard slot epoch position n_tokens origin budget tokens doc spans "
    "removed kept component_id node root ids _cell _place a.b"
).split()


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows, partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    extra_columns = [lit(name).alias(name) for name in CLASHING_NAMES]
    return docs.select(
        "*", *extra_columns, create_map(lit("k"), lit(1)).alias("unsortable")
    )


def random_words(n_words: int, seed: object, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples, using a deterministic, null-safe sort."""
    return sorted(map(tuple, rows), key=repr)


def edge_case_texts(n_texts: int, seed: int = 0) -> list[str]:
    """Generate random strings from fragments that exercise tokenizer split and merge rules."""
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        " ",
        "　",
        "\x85",
        "\x00",
        "\x1c",
    ]
    fragments += [
        "the",
        "ing",
        "a",
        "aaa",
        "Th",
        "é",
        "ß",
        "文字",
        "\U0001f600",
        "\U000e0041",
        "привет",
        "▁",
    ]
    fragments += [
        "1",
        "2024",
        "'s",
        "'ll",
        "'",
        ".",
        "...",
        ",",
        "!!",
        "_",
        "=",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ]
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(n_texts)
    ]
