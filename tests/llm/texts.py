"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

SYLLABLES = "ba be bi bo bu ka ke ki ko ku ma me mi mo mu ta te ti to tü".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = "key row item size score kept words bucket findings cut leads n_items maybe grade trials address".split()


def generate_words(seed, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(seed, count: int) -> str:
    return " ".join(generate_words(seed, count))


def replace_words(text: str, *positions: int, by: str = "changed") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{by}{position}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows with null, empty, blank, non-ASCII and very long texts, plus duplicate rows, duplicate IDs and null IDs."""
    texts = [
        None,
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "oNE\n",
        "É ñ ß 😀 İ\x00",
        generate_text("long", 30_000),
        "x" * 20_000,
    ]
    duplicate_row = (first_id - 1, generate_text("repeated", 70))
    duplicate_id_rows = [
        (first_id - 2, generate_text("one", 60)),
        (first_id - 2, generate_text("other", 60)),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *duplicate_id_rows,
        *[(None, generate_text("nameless", 60))] * 2,
    ]


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.lit("mine"))
        | {"tags": F.create_map(F.lit("a"), F.lit(1))}
    )


def table(spark: SparkSession, rows: Iterable[Sequence], **schema: str) -> DataFrame:
    return make_df(spark, (dict(zip(schema, row, strict=True)) for row in rows), schema)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns whose names clash with the operators' internal columns."""
    return with_clashing_columns(table(spark, rows, doc_id="bigint", text="string"))


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert [
        tuple(row) for row in result_df.select(*CLASHING_COLUMNS).distinct().collect()
    ] == [("mine",) * len(CLASHING_COLUMNS)]


def uses_python(rows: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow",
            rows._jdf.queryExecution().executedPlan().toString(),
        )
    )


def split_words(text: str | None, lower: bool = True) -> list[str]:
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]


def sliding_windows(words: Sequence[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingle_set(text: str | None) -> set[tuple]:
    words = split_words(text)
    return set(sliding_windows(words, min(5, len(words)))) if words else set()


def expected_cluster_ids(rows: Sequence[tuple], threshold: str) -> list[int | None]:
    """Return the lowest doc_id in each (doc_id, text) row's connected component, using all-pairs Jaccard similarity."""
    shingle_sets = [
        set() if doc_id is None else shingle_set(text) for doc_id, text in rows
    ]
    clusters = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = clusters[i] | clusters[j]
            for member in merged:
                clusters[member] = merged
    return [min(rows[member][0] for member in cluster) for cluster in clusters]
