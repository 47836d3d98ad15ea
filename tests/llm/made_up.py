"""Synthetic text data for the tests, including deliberately unusual edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.rows import create_small_table

SYLLABLES = {
    "aa": "ka lo mi nu ta ve ri so pe du".split(),
    "bb": "str ock wig zum brä fen sch uld erk ött".split(),
    "cc": "ол ми ра ту не ва ско при де жу".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "two  words ",
    "  Leading and   inner spaces,\tand a tab.\r\nNext line \n next ",
    "no\u00a0break \u00a0 em\u2003 space\u3000 \x85 \x1c end",
    "a ▁ marker▁ ▁▁ inside ▁",
    "<s> </s> <unk> <|endoftext|> a\n <|endoftext|>b",
    "it's they're I'd've 'quoted' x.'s 3.14, a,b;c!? e.g. ...",
    "😀😀 汉字かな ﬁ İ ß \x00 \ufeff \ufffd e\u0301 Ελληνικά кириллица",
    "12345 67890 #*$%&|<>",
    "x" * 3000,
    " " * 50,
    "la " * 400,
]


def words(count: int, seed: int, language: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(count)]


def prose(count: int, seed: int, language: str = "aa", line_words: int = 12) -> str:
    tokens = words(count, seed, language)
    return "\n".join(
        " ".join(tokens[i : i + line_words]) for i in range(0, count, line_words)
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts))


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_small_table(spark, rows, schema).coalesce(2)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))
