"""Helpers and sample data for the corpus tests. All text is synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r ",
    "one",
    "Two Words",
    "12 345 + 6.78",
    "İstanbul ΣΊΣΥΦΟΣ straße é 漢字かな 😀😀",
    "no break     　wide \x85next\x1c \x00 nul",
    "it's  we'll   they've\n\n\n don't <|endoftext|> done  ",
]

SYLLABLES = {
    "north": "sk ol fj or den vik strom hall".split(),
    "south": "ma ri so la ne ia to cé".split(),
    "east": "жи ко ва ни ст ра по ль".split(),
}


def create_partitioned_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with at most two partitions. ``rows`` may be empty."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(2)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_partitioned_df(spark, list(enumerate(texts)))


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal columns to ``df``, each with its own name as its value."""
    return df.withColumns({name: lit(name) for name in column_names})


def prose(rng: random.Random, words: int, language: str = "north") -> str:
    """Generate a text of ``words`` random words in a synthetic language."""
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(words)
    )
    return " ".join(map("".join, word_syllables))


def get_vocabulary_path(filename: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)


def brute_force_components(ids: list[int], is_linked) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using brute-force BFS."""
    components: dict[int, int] = {}
    for start in sorted(ids):
        queue = [] if start in components else [start]
        components.setdefault(start, start)
        for node in queue:
            neighbours = [
                other
                for other in ids
                if other not in components and is_linked(node, other)
            ]
            components |= dict.fromkeys(neighbours, start)
            queue += neighbours
    return components


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    df.explain()
    return capsys.readouterr().out
