"""Small test corpora for the text operators. All texts, names and credentials are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedmill.operators.frames import create_literal_df

type Doc = tuple[int | None, str | None]

# Text fragments that often expose differences in tokenization, whitespace rules and case folding.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "aa",
        "the",
        "The",
        "r",
        "e",
        "l",
        "ing",
        "1",
        "23",
        "٣",
        "½",
        "!",
        "...",
        "-",
        "_",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\f",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
    ),
    *("'", "'s", "'re", "'l", "'ll", "'v", "'S", "é", "É", "İ", "Σ", "中文", "😀"),
    *("\N{EM SPACE}", "e\N{COMBINING ACUTE ACCENT}", "\N{REPLACEMENT CHARACTER}"),
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<",
        "|",
        ">",
        "▁",
        "<s>",
        "<0x41>",
    ),
]

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    """spans n_tokens ids row document key lines line_no fingerprint component_id keep
    perplexity score term raw _0 _row _earlier n_hit kept_text a.b""".split()
)


def generate_random_texts(
    fragments: Sequence[str], count: int, longest: int = 50, seed: int = 0
) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, longest))) for _ in range(count)
    ]


def generate_prose(
    rng: Random, n_words: int, syllables: str = "ka lo mi ren tus a ob il"
) -> str:
    """Generate sentences in a synthetic language that alternates short and long words."""
    syllable_pool, words = syllables.split(), []
    while len(words) < n_words:
        sentence = [
            "".join(
                rng.choices(syllable_pool, k=rng.randint(2, 4) if position % 2 else 1)
            )
            for position in range(2 * rng.randint(3, 7))
        ]
        words += f"{' '.join(sentence).capitalize()}.".split()
    return " ".join(words)


def with_edge_case_rows(
    texts: Sequence[str], long_text: str | None = None
) -> list[Doc]:
    """Assign IDs, then add null, blank and long texts, a duplicate row, and duplicate and null IDs."""
    long_text = long_text or " ".join(texts) * (200_000 // len(" ".join(texts)) + 1)
    docs: list[Doc] = list(enumerate([*texts, None, "", " \n", long_text]))
    return [*docs, docs[0], (1, texts[-1]), (None, texts[1]), (None, None)]


def documents(
    spark: SparkSession, docs: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns that test for column name collisions."""
    df = create_literal_df(spark, "doc_id long, text string", docs).repartition(
        partitions
    )
    return df.select("*", *(lit("given").alias(name) for name in CONFLICTING_COLUMNS))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()
