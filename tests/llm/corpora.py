"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Docs = list[tuple[int | None, str | None]]

SYLLABLES = {
    "en": "th er on an in ed ing ou st ly wh ea".split(),
    "de": "sch ein ung ge ber ü keit pf ach lich tz ö".split(),
    "es": "ción os ado ñ rr que ta ll í ga ez mi".split(),
}

# Output and intermediate column names used by the operators.
INTERNAL_COLUMN_NAMES = (
    "row hash block bucket key digest size count first lines line leaf node class salt rank number length "
    "kept reason ratio score languages shard slot n_bytes n_removed n_lines dropped token_ids trained offset"
).split()


def generate_text(
    seed: int, num_words: int, lang: str = "en", line_words: int = 25
) -> str:
    rng = random.Random(f"{seed}{lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_docs() -> Docs:
    """Return documents with null, empty, blank and very long texts, null and duplicate ids, and duplicate rows."""
    duplicate_text = generate_text(901, 80)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\r\x0b\x0c "),
        (9003, "one"),
        (9004, "\n\nÜBER 字字字 x\x00y 🙂\n"),
        (9005, generate_text(900, 30_000)),
        (9006, "a" * 5000),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, generate_text(902, 60)),
        (9008, duplicate_text),
        (None, duplicate_text),
        (None, generate_text(903, 60)),
        (None, None),
        (-5, "a" * 70),
    ]


def create_docs_df(spark: SparkSession, docs: Docs) -> DataFrame:
    return spark.createDataFrame(docs, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in (*INTERNAL_COLUMN_NAMES, "odd.name") if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def rows_match(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> bool:
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    assert (
        not actual - expected and not expected - actual
    ), f"{actual - expected!r:.600} but {expected - actual!r:.600}"
    return True
