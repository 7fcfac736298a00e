"""Helpers for small test corpora. All words, credentials, insults and chats are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.sources.tables import create_local_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = """
    _origin _salt _salts anomaly component_id count digest kept label matches n_words offset parts
    pattern place root row score secrets start token_ids
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "\x00\ufeff é́ 漢字 🎵\u00a0x\x1cy\r\n",
]


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of ``num_words`` random words, with one sentence per line."""
    tokens = words(rng, num_words)
    return "\n".join(
        " ".join(tokens[n : n + 12]).capitalize() + "." for n in range(0, num_words, 12)
    )


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with ``num_edits`` random word deletions, substitutions or insertions."""
    edited = list(original)
    for index in sorted(rng.sample(range(len(edited)), num_edits), reverse=True):
        new_word = f"new{rng.randrange(10**6)}"
        edited[index : index + 1] = rng.choice(
            [[], [new_word], [new_word, edited[index]]]
        )
    return edited


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    names = [column.split()[0] for column in ddl.split(", ")]
    df = create_local_df(
        spark, [dict(zip(names, row)) for row in rows], ddl
    ).repartition(3)
    return df.withColumns(
        {n: F.lit("extra") for n in CLASHING_COLUMNS if n not in names}
    )


def create_docs_df(spark: SparkSession, texts: Mapping | list) -> DataFrame:
    """Create a documents DataFrame from an ID-to-text mapping, or a list with indices as IDs."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return table(spark, rows, "doc_id long, text string")


def create_docs_with_invalid_ids(spark: SparkSession, text: str) -> DataFrame:
    """Create three documents with the same text: two with ID 1 and one with a null ID."""
    return table(
        spark, [(1, text), (1, text), (None, text)], "doc_id long, text string"
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return df.orderBy(df.columns[0]).collect()


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("EvalPython", "InPandas", "InArrow"))
