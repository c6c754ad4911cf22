"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the dataset's table directory, and
processes the previous stage's full output. All but the last return the `documents` columns.

Every stage drops extra columns and rows with a null doc_id, deduplicates by doc_id, and returns
empty output for empty input. Nulls in lang, source and n_chars are preserved.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import one_per_id, materialize
from landfall.llm.language import identify_languages, fit_language_model
from landfall.llm.mixing import apply_mixture, plan_mixture
from landfall.llm.packing import pack_documents
from landfall.llm.queries import (
    DOMAIN_WEIGHTS,
    END_ID,
    TOKENIZER_FILE,
    labelled_domains,
    table,
)
from landfall.llm.simhash import drop_near_duplicates
from landfall.llm.substrings import remove_repeats
from landfall.llm.tokens import read_tokenizer

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on `lang` and drop the documents it rejects.

    Rejected documents include those whose text is null, empty or contains no letters.
    """
    docs = one_per_id(docs.select(COLUMNS), "doc_id")
    return (
        identify_languages(docs, fit_language_model(docs))
        .filter("NOT rejected")
        .select(COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate cluster; texts with no words form one cluster."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and update n_chars.

    Documents with all their words removed are dropped. Unaffected ones are kept, even if empty.
    """
    deduped_df = remove_repeats(docs.select(COLUMNS), min_words=20)
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample domains that exceed their target weight. Domains are learned from `labels`.

    Nothing is upsampled, since the previous stages have just removed duplicates. If no document
    has a label, all documents are kept.
    """
    docs = docs.select(COLUMNS)
    plan = plan_mixture(
        docs, labelled_domains(spark, sf_dir), DOMAIN_WEIGHTS, max_rate=1.0
    )
    return apply_mixture(docs, plan)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 4,096-token sequence.

    A null or empty text produces a single chunk containing only the end token id.
    """
    chunks = pack_documents(
        docs, read_tokenizer(TOKENIZER_FILE), END_ID, capacity=4_096
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
