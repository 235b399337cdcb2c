"""Ready-made corpus jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir, stored_table
from ..sources.tables import read_table
from . import bpe, centroids, divergence, fingerprints, html_text, language, minhash, packing, quality, secrets, unigram, vectors, warc
from .sample import bounded_sample

# Labelled texts that a classifier is fitted on, per label.
LANGUAGE_TEXTS = 4_000
QUALITY_TEXTS = 6_000

SEQUENCE_TOKENS = 4096
END_ID = 1


def fold(key: str, folds: int) -> Column:
    """The held-out fold of a row: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string")) % folds


def fitted_language_model(documents: DataFrame) -> language.LanguageModel:
    """A model of the languages of ``documents``, without the held-out third."""
    labelled = documents.filter(fold("doc_id", 3) != 1).select("doc_id", "text", "lang")
    return language.fit_languages(bounded_sample(labelled, "lang", "doc_id", LANGUAGE_TEXTS))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out third."""
    documents = read_table(spark, folder, "documents")
    found = language.language_of(F.col("text"), fitted_language_model(documents))
    return (documents.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def fitted_quality_model(spark: SparkSession, folder: str, documents: DataFrame) -> quality.QualityModel:
    """A model of the quality labels, without the held-out fifth; the sampled labels are few enough to broadcast."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").filter(fold("doc_id", 5) != 0)
    chosen = bounded_sample(labels, "quality", "doc_id", QUALITY_TEXTS)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    return quality.fit_quality(stored_table(texts, "labelled-texts"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    model = fitted_quality_model(spark, folder, documents)
    return (documents.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                             quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    documents = read_table(spark, folder, "documents")
    return documents.select("doc_id", unigram.token_count(F.col("text"), unigram.vocabulary(spark)).alias("n_tokens"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests for comparing tokenizer versions."""
    both = bpe.round_trip(F.col("text"), bpe.tokenizer_file(spark))
    encoded = read_table(spark, folder, "documents").select("doc_id", both.alias("both")).select("doc_id", "both.*")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into training sequences of 4096 tokens."""
    return packed(read_table(spark, folder, "documents"))


def packed(documents: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(F.col("text"), bpe.tokenizer_file(documents.sparkSession), SEQUENCE_TOKENS, END_ID)
    return packing.pack(documents.select("doc_id", F.inline(pieces)), SEQUENCE_TOKENS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, with one document of each group kept."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings, with one vector of each group kept."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back, in the order of their URLs' capture histories.

    The table has no capture time, so every record bears the same one.
    """
    archives = fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives, F.lit("2026-01-01T00:00:00Z").cast("timestamp"))
    return warc.capture_index(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.with_main_text(pages, "text").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, compared with that of an edited copy and of the next document.

    The edited copy has its last quarter replaced by the start of the next document.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = fingerprints.with_next(documents, "doc_id", "text", {"picked": fingerprints.selected(F.col("text"))})
    length = F.length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", 1, length - quarter), F.substring(F.coalesce("next_text", F.lit("")), 1, quarter))
    rows = rows.select("doc_id", length.cast("long").alias("n_chars"), "picked", "next_picked", edited.alias("edited"))
    rows = rows.select("*", fingerprints.selected(F.col("edited")).alias("edited_picked"))
    digest = lambda picked: F.sha2(F.array_join(F.transform(picked, lambda x: x.cast("string")), " "), 256)
    own = fingerprints.hashes(F.col("picked"))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        digest(F.col("picked")).alias("fingerprint"), digest(F.col("edited_picked")).alias("edited_fingerprint"),
        fingerprints.likeness(own, fingerprints.hashes(F.col("edited_picked"))).alias("near_edited"),
        F.coalesce(fingerprints.likeness(own, fingerprints.hashes(F.col("next_picked"))), F.lit(0.0)).alias("near_next"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and in which ones."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with its distance and a digest of the cluster's centroid."""
    clustered = centroids.cluster_vectors(read_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and all spans."""
    found = read_table(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    known = F.filter("found", lambda f: f["kind"] != "literal")
    count = lambda kind: F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
