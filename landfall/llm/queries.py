"""Run the corpus operators with production settings on a directory of Parquet tables.

documents    doc_id, text, lang, source, n_chars
labels       doc_id, quality, toxic: annotations for a subset of the documents
pages        page_id, url, html
embeddings   vec_id, embedding
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import materialize, sanitize_text
from landfall.llm.language import identify_languages, fit_language_model
from landfall.llm.mixing import plan_mixture
from landfall.llm.neighbours import build_index, search_index
from landfall.llm.packing import pack_chunks, estimate_shard_count, tokenize_into_chunks
from landfall.llm.ppm import compute_code_lengths, train_context_model
from landfall.llm.simhash import find_near_duplicate_groups
from landfall.llm.substrings import remove_repeats
from landfall.llm.tokens import read_tokenizer
from landfall.llm.unigrams import count_words, compute_unigram_scores
from landfall.llm.warc import payload_digest, read_warc, write_warc
from landfall.operators.joins import lookup
from landfall.storage import Scratch

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Target fraction of training tokens for each domain.
DOMAIN_WEIGHTS = {"clean": 0.90, "low_quality": 0.05, "toxic": 0.05}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (doc_id, domain) for labelled documents. The domain is null if the labels are null."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when(F.col("quality") == 0, "low_quality")
        .when(F.col("quality") == 1, "clean")
    )
    return table(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one third of the documents from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a PPM model and a unigram baseline.

    One seventh of the documents is held out from training for both models.
    """
    docs = table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=7)
    word_counts = count_words(docs.filter(~held_out))
    ppm_model = train_context_model(docs.filter(~held_out))
    baseline = compute_unigram_scores(docs, word_counts).withColumnRenamed(
        "score", "base_score"
    )
    return baseline.join(compute_code_lengths(docs, ppm_model), "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(word_counts.total).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints of 3-word shingles are within Hamming distance 2."""
    groups = find_near_duplicate_groups(
        table(spark, data_dir, "documents"), 3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first, and hash the remaining text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(sanitize_text(), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeats(docs, min_words=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each page's payload metadata."""
    archive_dir = Scratch(spark, "archives").path
    write_warc(table(spark, data_dir, "pages"), archive_dir)
    fields = F.col("fields")
    records = materialize(
        read_warc(spark, archive_dir).select(
            fields["warc-page-id"].cast("bigint").alias("page_id"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            payload_digest(F.col("payload")).alias("payload_digest"),
            fields["warc-type"].alias("record_type"),
            F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    payloads = responses.drop("record_type").withColumnRenamed("page_id", "refers_to")
    resolved = lookup(revisits, payloads, ["response"])
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours for each vec_id divisible by 50."""
    embeddings = table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences, with a checksum for each chunk."""
    docs = table(spark, data_dir, "documents")
    chunks = tokenize_into_chunks(docs, read_tokenizer(TOKENIZER_FILE), END_ID)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        estimate_shard_count(docs),
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that match the target domain weights."""
    docs = table(spark, data_dir, "documents")
    labels = labelled_domains(spark, data_dir)
    posteriors = (
        F.zeroifnull(F.col("posteriors")[domain]).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    )
    plan = plan_mixture(docs, labels, DOMAIN_WEIGHTS)
    return plan.select("doc_id", "n_tokens", *posteriors, "rate", "copies")


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
