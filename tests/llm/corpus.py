"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts that catch code confusing bytes, UTF-16 code units and code points, or types of whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "İstanbul ΟΔΥΣΣΕΎΣ Straße ǅ e\u0301 \u0301x ﬁ",
    "no\u00a0break\u2028line\u3000wide \u0085 next\u00a0  é  \u2029  x\x1c \x1f  y",
    "😀 𝒳𝒴 中文没有空格 ภาษาไทย\n\n  indented\r\nline \x00 end ",
    "it's we'LL 1234 ½ a<|endoftext|>b\n <|endoftext|> <|startoftext|><|ENDOFTEXT|>",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int = 80) -> str:
    """Generate random words, with almost no overlap between different seeds."""
    rng = random.Random(seed)
    lengths = (rng.randint(3, 8) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=length)) for length in lengths
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return make_df(spark, rows, "doc_id long, text string")


def read_sample_rows(
    sample_dir: str, table: str = "documents"
) -> list[tuple[int, str]]:
    """Read ``(id, text)`` pairs from a table in the sample dataset."""
    arrow_table = pq.read_table(f"{sample_dir}/{table}.parquet")
    return list(
        zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist(), strict=True)
    )


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Find the connected components of a graph using breadth-first search."""
    adjacency = {}
    for a, b in edges:
        adjacency.setdefault(a, set()).add(b)
        adjacency.setdefault(b, set()).add(a)
    components = set()
    while adjacency:
        queue = [next(iter(adjacency))]
        for node in queue:
            queue += adjacency.pop(node, ())
        components.add(frozenset(queue))
    return components
