"""Run the corpus operators as jobs on the Parquet tables in a data directory, or as pipeline stages.

A job takes ``(spark, data_dir)`` and reports on a whole table. A stage takes ``(spark, docs, data_dir)`` and
transforms the input documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealdesk.llm import (
    chat,
    decontamination,
    html_text,
    packing,
    pii,
    quality,
    simhash,
    spotsigs,
    substrings,
    urls,
)
from dealdesk.llm.boosting import Forest
from dealdesk.operators.sizing import repartition_small_input

URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)
TOKENIZER_FILENAME = "byte_bpe_50k.json"
FOLDS = 5


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )


def _resolve_tokenizer_file(path: str | None) -> str:
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILENAME}"
        )
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def _is_holdout() -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def _train_quality_model(spark: SparkSession, data_dir: str) -> Forest:
    return quality.fit_quality_model(
        _read_documents(spark, data_dir),
        read_corpus(spark, data_dir, "labels").filter(~_is_holdout()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The ``held_out`` fold (20%) is excluded from training for use in evaluation."""
    score = quality.quality_score(_train_quality_model(spark, data_dir))
    scored_df = _read_documents(spark, data_dir).select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest ID in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def similar_pairs(
    spark: SparkSession, data_dir: str, threshold: float = spotsigs.SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return pairs of similar documents using SpotSigs.

    The first document with each fingerprint is its representative. It is paired with the other documents that share
    the fingerprint and with all similar representatives.
    """
    members_df, pairs_df = spotsigs.find_similar_documents(
        _read_documents(spark, data_dir), threshold
    )
    return pairs_df.union(
        members_df.filter("class_id < doc_id").select("class_id", "doc_id", F.lit(1.0))
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild conversations from the ``chat_events`` log and render them with their loss masks."""
    return chat.format_chats(read_corpus(spark, data_dir, "chat_events"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: matched word and item counts, and the matching spans."""
    overlap_df = decontamination.find_contamination(
        _read_documents(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _format_spans(F.col("hits"), "start", "end").alias("hit_spans"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of the high-confidence kinds."""
    high_confidence_kinds = [
        recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    return pii.find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(
            _format_spans(filter_spans(*high_confidence_kinds), "kind", "start", "end"),
            256,
        ).alias("base_sha256"),
        _format_spans(F.col("pii"), "kind", "start", "end").alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its tokens."""
    return packing.pack_documents(
        _read_documents(spark, data_dir),
        _resolve_tokenizer_file(tokenizer_file),
        with_ids=False,
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report what was removed from each document."""
    return substrings.remove_repeated_passages(_read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    return html_text.extract_text(
        repartition_small_input(read_corpus(spark, data_dir, "pages"))
    ).select("page_id", "url", "text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to similarity to URLs that match a rule."""
    classified_df = urls.classify_urls(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "p_block"
    )


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in ``data_dir``. With no labels, keep all rows."""
    return quality.filter_by_quality(
        repartition_small_input(docs), _train_quality_model(spark, data_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group. Null and blank texts form a single group."""
    return simhash.drop_near_duplicates(repartition_small_input(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        repartition_small_input(docs), read_corpus(spark, data_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null, with ``n_chars`` set to 0."""
    redacted_df = pii.redact_pii(repartition_small_input(docs))
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    )


def pack(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack their pieces into training sequences, including token IDs in the output."""
    return packing.pack_documents(
        repartition_small_input(docs), _resolve_tokenizer_file(tokenizer_file)
    )
