"""Predefined queries over a corpus directory, whose tables are stored as ``<name>.parquet``.

==========  ==========================================================
documents   ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
labels      ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents
benchmark   ``item_id`` and ``text`` of test items to exclude from training
embeddings  ``vec_id`` and ``embedding``
==========  ==========================================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    transform,
)

from citeloom.llm import (
    decontamination,
    language_id,
    language_model,
    licenses,
    near_duplicates,
    packing,
    sharding,
    token_files,
    top_k,
    toxicity,
)
from citeloom.llm.tokens import TokenVocabulary, ids_checksum, get_vocabulary_path
from citeloom.operators.relational import spread
from citeloom.sources.scratch import materialize, new_scratch_location

N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SEQUENCE_LENGTH = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, partitioned across all cores even if the input is one small file."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def training_vocabulary() -> TokenVocabulary:
    """Return the vocabulary used for token files and packed sequences."""
    return TokenVocabulary(get_vocabulary_path("word_bpe_49k.json"), end_id=2)


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _is_classifier_holdout() -> Column:
    return _in_fold(0, 5).alias("held_out")


def fit_language_identifier(
    spark: SparkSession, data_dir: str
) -> language_id.LanguageIdentifier:
    """Train a language identifier on an 80% split of the documents."""
    train_docs = read_documents(spark, data_dir).filter(~_is_classifier_holdout())
    pieces = language_id.read_pieces(get_vocabulary_path("piece_bpe_32k.model"))
    return language_id.train_language_identifier(train_docs, pieces)


def fit_toxicity_tagger(spark: SparkSession, data_dir: str) -> toxicity.ToxicityTagger:
    """Train a toxicity tagger on an 80% split of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_classifier_holdout())
    return toxicity.train_tagger(read_table(spark, data_dir, "documents"), labels)


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each common license detected in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other vectors by inner product for every 50th id, quantised to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"), top_k.quantise("embedding", 256).alias("vector")
    )
    queries = vectors.filter("id % 50 = 0").withColumnRenamed("id", "qid")
    hits = top_k.search_forest(top_k.build_forest(vectors), queries, k=5, skip_own=True)
    return hits.withColumnsRenamed({"qid": "query_id", "id": "vec_id"})


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 5-word shingles and a 0.8 threshold."""
    return near_duplicates.find_near_duplicates(read_documents(spark, data_dir)).drop(
        "n_rows"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    model = fit_language_identifier(spark, data_dir)
    predictions = language_id.identify_languages(read_documents(spark, data_dir), model)
    return predictions.select("doc_id", _is_classifier_holdout(), "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 6/7 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    location = new_scratch_location(spark, "ngrams")
    model = language_model.train_language_model(docs.filter(~held_out), location)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_training_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and stratifying by source."""
    text = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    assignments = sharding.interleave(
        materialize(doc_metadata), N_SHARDS, key=["doc_id", "text_crc32"]
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, even with its values changed."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(
        read_documents(spark, data_dir), benchmark
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, then read back their offsets, lengths and checksums."""
    vocabulary = training_vocabulary()
    location = new_scratch_location(spark, "tokens")
    token_files.write_token_files(read_documents(spark, data_dir), location, vocabulary)
    return token_files.read_token_files(spark, location).select(
        "doc_id",
        "start",
        "n_tokens",
        ids_checksum("ids", vocabulary.dtype).alias("ids_crc32"),
    )


def describe_packing(docs: DataFrame) -> DataFrame:
    """Pack documents and replace each chunk's token ids with their checksum.

    Each chunk fills a whole sequence, so its ``offset`` within the sequence is always 0.
    """
    vocabulary = training_vocabulary()
    return packing.pack_by_powers_of_two(docs, vocabulary, SEQUENCE_LENGTH).select(
        "doc_id",
        "start",
        "length",
        ids_checksum("ids", vocabulary.dtype).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("bigint").alias("offset"),
        "bucket_slot",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into unpadded sequences of at most 4,096 tokens."""
    return describe_packing(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic character spans, e.g. "4-9 31-36"."""
    tagger = fit_toxicity_tagger(spark, data_dir)
    ranges = transform("spans", lambda span: concat_ws("-", span["start"], span["end"]))
    return toxicity.score_toxicity(read_documents(spark, data_dir), tagger).select(
        "doc_id",
        _is_classifier_holdout(),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        array_join(ranges, " ").alias("offsets"),
    )
