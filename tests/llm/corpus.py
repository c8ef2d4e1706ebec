"""Synthetic test documents, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Extra input columns whose names collide with the operators' internal columns.
CLASHING_COLUMNS = """
    text_hash docs findings document record cut spans first end digest_1 fingerprint component leads
    rows mentions toxicity toxic secrets matches n_words chunks shared part position start node
""".split()


def generate_text(seed: int, num_sentences: int) -> str:
    """Generate sentences of random pseudo-words. Each seed produces a distinct text."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo ße zé".split()

    def random_word() -> str:
        return "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    def random_sentence() -> str:
        words = " ".join(random_word() for _ in range(rng.randint(3, 14)))
        return words + rng.choice([". ", ".\n", "! "])

    return "".join(random_sentence() for _ in range(num_sentences))


EDGE_CASE_ROWS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\n"),
    (None, generate_text(1, 9)),
    (None, generate_text(2, 9)),
    (None, None),
    (1004, generate_text(3, 40)),
    (1004, generate_text(3, 40)),
    (1005, generate_text(4, 6)),
    (1005, generate_text(5, 6)),
    (1006, generate_text(3, 40)),
    (-7, "One"),
    (2**62, "İstanbul  ΟΔΟΣ é    漢字。😀 it's\x00\r\n\n <|endoftext|> end "),
    (1007, generate_text(6, 20_000)),
    (1008, "x" * 5000),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Build a DataFrame with three partitions and append ``CLASHING_COLUMNS``."""
    records = [dict(zip(columns, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))
    return df.repartition(3).withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct tuple of values in the given columns."""
    return Counter(
        zip(*(column.to_pylist() for column in df.select(*columns).toArrow().columns))
    )


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
