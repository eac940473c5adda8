"""Jobs that apply the corpus operators to whole tables with production settings.

Each job takes a Spark session and the directory containing ``documents`` (doc_id, text, lang,
source), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id, embedding) as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from creditloom.llm.bpe import round_trip
from creditloom.llm.columns import in_fold
from creditloom.llm.language_id import identify_languages, train_classifier
from creditloom.llm.minhash import MinHash
from creditloom.llm.mixing import MixConfig, compute_mix_allocations, cycle_weights
from creditloom.llm.near_duplicates import near_duplicates
from creditloom.llm.ngram_model import score_texts, train_ngram_model
from creditloom.llm.secret_scan import BASE_RULES, BlobLedger
from creditloom.llm.top_k import quantize_embeddings, top_k
from creditloom.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from creditloom.llm.vocabulary import Vocabulary
from creditloom.sources.inputs import read_input
from creditloom.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
TRAINING_MIX = MixConfig(cycle_weights(5, 2, 1), volume=1.5, max_passes=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of them ``held_out`` from training."""
    docs = read_input(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    model = train_classifier(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and decoded text."""
    docs = read_input(spark, data_dir, "documents")
    return round_trip(docs, Vocabulary.from_file(TOKENIZER_FILE)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for base rules.

    Given the ``ledger_dir`` of an earlier run, only new texts and changed rules are scanned.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = BlobLedger(spark, ledger_dir or new_scratch_path(spark, "blob-ledger"))
    return ledger.scan(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those that share at least 80% of their bigrams."""
    return near_duplicates(
        read_input(spark, data_dir, "documents"), MinHash(words=2, percent=80)
    )


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labelled documents, holding out a fifth of them."""
    labels = read_input(spark, data_dir, "labels").filter(~in_fold(5, 0))
    return learn_lexicon(read_input(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using ``toxicity_lexicon``."""
    docs = read_input(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(5, 0)
    )
    scored = score_toxicity(docs, toxicity_lexicon(spark, data_dir))
    return scored.select("doc_id", "held_out", "score", "predicted", "hits")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation and shard assignments under ``TRAINING_MIX``."""
    return compute_mix_allocations(
        read_input(spark, data_dir, "documents"), TRAINING_MIX
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each vector whose id is divisible by 100."""
    vectors = quantize_embeddings(read_input(spark, data_dir, "embeddings"), scale=1024)
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, with a seventh ``held_out`` from training."""
    docs = read_input(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_ngram_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
