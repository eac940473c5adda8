"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom.functions.literals import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic edge cases that tend to break text operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "12345 !!!",
    "a\xa0b\u2003c\x1cd\x85e",
    "ΟΔΟΣ İstanbul ǅ ß ﬁ e\u0301 한국어 \u1112\u1161\u11ab",
    "😀 👩\u200d👩\u200d👧 日本語のテキスト \x00 nul",
    "la " * 3_000,
    "x" * 70_000,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score hits density predicted lang_pred ids decoded hashes positions blob node size draw row "
    "origin shard order path host rule verdict canonical listed found page spans count toxic "
    "held_out Leader _record _hashed _block _found _identity _fate _copy _key _salt a.b"
).split()


def make_documents_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_literal_df(spark, rows_with_length, DOCUMENT_SCHEMA).repartition(
        num_partitions
    )


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows for ``EDGE_CASE_TEXTS``, plus a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [*rows, rows[3], (first_id + 3, "the same id again"), (None, "no id at all")]


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return rows.select(
        "*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_words(seed: int, count: int, vocab_size: int = 5_000) -> list[str]:
    """Generate a reproducible list of synthetic words."""
    digits_to_letters = str.maketrans("0123456789", "bcdfghkmnp")
    word_ids = random.Random(seed).choices(range(vocab_size), k=count)
    return ["w" + str(word_id).translate(digits_to_letters) for word_id in word_ids]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )


def get_fold(doc_id: int, num_folds: int) -> int:
    """Return a document's fold based on the CRC32 hash of its id."""
    return zlib.crc32(str(doc_id).encode()) % num_folds


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    return as_tuples(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def as_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Convert a DataFrame or Arrow table to tuples, preserving row order."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable in a deterministic order."""
    return sorted(as_tuples(rows) if isinstance(rows, DataFrame) else rows, key=repr)
