"""Small test corpora and helpers. All text defined in this module is synthetic."""

import re
import string
from collections import Counter
from functools import cache
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lokerlens.llm.queries import TOKENIZER
from lokerlens.llm.tokenization import resolve_tokenizer_path
from tests import support

SAMPLE_DIR = support.get_sample_dir("sf0.01")

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row label score start length ids size node group block spans gaps features offset _route"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba be bi ko ku la lo ma me na ni pa ra ri sa so ta tu wa ya".split()


def generate_text(seed, n_words):
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_rows():
    """Return rows with null IDs and text, empty and very long text, duplicates and a reused ID."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n "),
        (None, generate_text("no id", 30)),
        (None, None),
        (9004, generate_text("repeated", 40)),
        (9004, generate_text("repeated", 40)),
        (9004, generate_text("same id", 25)),
        (9005, "Ünï çödé 漢字かな 🙂🙂 \x00\xa0\u2028 İK " * 4),
        (-7, "one"),
        (2**62, generate_text("long", 60_000)),
    ]


def make_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) rows, adding columns to test for name collisions."""
    df = spark.createDataFrame(table(rows, doc_id=pa.int64(), text=pa.string()))
    return df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS}
    ).repartition(num_partitions)


def table(rows, **columns):
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def write_corpus(output_dir, rows, labels=(), benchmark=()):
    """Write the documents, labels and benchmark tables as Parquet and return the directory path."""
    docs = table(rows, doc_id=pa.int64(), text=pa.string())
    docs = docs.append_column(
        "n_chars", pa.array([t and len(t) or 0 for _, t in rows], pa.int64())
    )
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.nulls(len(rows), pa.string()))
    tables = {
        "documents": docs,
        "labels": table(
            labels, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32()
        ),
        "benchmark": table(benchmark, item_id=pa.int64(), text=pa.string()),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def read_sample_rows(name="documents", columns=("doc_id", "text")):
    return [
        tuple(row[column] for column in columns)
        for row in support.read_rows(SAMPLE_DIR, name)
    ]


def lower(text):
    return (text or "").translate(_LOWER_CASE)


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_token_ids(text, eos_id, name=TOKENIZER):
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def assert_rows_match_tuples(df, expected):
    """Assert that the rows of ``df`` equal the ``expected`` tuples as a multiset."""
    actual_counts = Counter(map(_to_hashable, df.collect()))
    expected_counts = Counter(map(_to_hashable, expected))
    assert (
        not actual_counts - expected_counts and not expected_counts - actual_counts
    ), f"unexpected {str(list(actual_counts - expected_counts))[:600]}, missing {str(list(expected_counts - actual_counts))[:600]}"


def _to_hashable(value):
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return bytes(value) if isinstance(value, bytearray) else value


@cache
def _tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))
