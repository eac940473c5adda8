"""Build a tokenized training mix from raw documents: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve their input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from creditloom.llm.bpe import round_trip
from creditloom.llm.minhash import MinHash
from creditloom.llm.mixing import mix_sources
from creditloom.llm.near_duplicates import drop_near_duplicates
from creditloom.llm.queries import TOKENIZER_FILE, TRAINING_MIX, toxicity_lexicon
from creditloom.llm.secret_scan import MASK, BlobLedger, redact_secrets
from creditloom.llm.toxicity import drop_toxic
from creditloom.llm.vocabulary import Vocabulary
from creditloom.session import build_session
from creditloom.sources.inputs import read_input
from creditloom.sources.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels. Keep null and empty texts."""
    return drop_toxic(docs, toxicity_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each group.

    Documents whose text is null or has no words are always kept.
    """
    return drop_near_duplicates(docs, MinHash(words=5, percent=80))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in ``text`` and recompute ``n_chars`` for redacted rows. Keep all rows."""
    masked = redact_secrets(
        docs, BlobLedger(spark, new_scratch_path(spark, "blob-ledger"))
    )
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", n_chars)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight into shuffled shards, excluding those with no words."""
    return mix_sources(docs, TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, ``n_tokens`` and the SHA-256 of the decoded text.

    All rows are kept. Null or empty text produces no tokens.
    """
    encoded = round_trip(docs, Vocabulary.from_file(TOKENIZER_FILE))
    summary = {
        "n_tokens": size("ids").cast("bigint"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded.withColumns(summary).drop("text", "decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back.

    Each stage writes to ``<output>/<stage name>``. ``output`` defaults to a shared scratch path.
    """
    docs = read_input(spark, sf_dir, "documents")
    output = output or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        stage_path = f"{output}/{name}"
        result.write.parquet(stage_path)
        docs = spark.read.schema(result.schema).parquet(stage_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the stages' results"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    run(build_session(args.local), args.data, args.output)


if __name__ == "__main__":
    main()
