"""Queries that run each corpus operator over a folder's ``documents``, ``pages`` and ``benchmark`` tables.

Large outputs such as token ids are returned as digests, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.filesystem import escape_glob
from tripflow.llm.boilerplate import drop_boilerplate_lines
from tripflow.llm.decontamination import find_benchmark_passages
from tripflow.llm.extraction import extract_main_text
from tripflow.llm.frames import LookupTable, row_key
from tripflow.llm.language_id import train_language_centroids
from tripflow.llm.language_model import train_language_model, with_subwords
from tripflow.llm.minmax import MinMaxHash
from tripflow.llm.near_duplicates import find_near_duplicate_groups
from tripflow.llm.packing import pack, tokenize_into_pieces
from tripflow.llm.secrets import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from tripflow.llm.sharding import assign_shards, shard_for_key
from tripflow.llm.subwords import BytePairs, resolve_vocabulary_path
from tripflow.llm.texts import configure_arrow_batch_size, sanitize_text
from tripflow.llm.word_counts import count_words
from tripflow.operators.projection import repartition_across_cores
from tripflow.sources.parquet import underutilizes_cores
from tripflow.workspace import materialize

NUM_SHARDS = 8


def read_table(
    spark: SparkSession, data_dir: str, name: str, partition_key: str | None = None
) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning by ``partition_key`` (if given) when too small to use all cores."""
    configure_arrow_batch_size(spark)
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(escape_glob(path))
    return (
        repartition_across_cores(df, partition_key)
        if partition_key and underutilizes_cores(df, path)
        else df
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning by ``doc_id`` if needed to parallelize text processing."""
    return read_table(spark, data_dir, "documents", "doc_id")


def load_standard_vocabulary() -> BytePairs:
    """Load the 50,000-token byte-level BPE vocabulary from ``TOKENIZER_DIR``."""
    return BytePairs.from_json(resolve_vocabulary_path("byte_bpe_50k.json"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    return find_benchmark_passages(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) as n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "contaminated",
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an eight-shard manifest: document size with separator, shard, slot, and shard after scaling to nine."""
    content = sanitize_text().cast("binary")
    manifest = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(manifest, NUM_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted_df = extract_main_text(read_table(spark, sf_dir, "pages", "page_id"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    pieces = tokenize_into_pieces(
        read_documents(spark, sf_dir), load_standard_vocabulary()
    )
    return pack(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) as ids_crc32", "doc_tokens"
        )
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language by nearest centroid, with 25% of documents held out from training."""
    docs = read_documents(spark, sf_dir).withColumn("held_out", _in_fold(2, 4))
    model = train_language_centroids(docs.filter("not held_out"))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus all spans as ``kind:start:end``.

    Spans cover the full regex match, so an assignment span runs from the name to the end of the value.
    """
    vocabulary = BytePairs.from_ranks(resolve_vocabulary_path("byte_bpe_50k.tiktoken"))
    return find_secrets(
        read_documents(spark, sf_dir), vocabulary, whole_matches=True
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) as n_{kind}"
            )
            for kind in SECRET_PATTERNS
        ),
        F.sha2(
            _format_spans(
                F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
            ),
            256,
        ).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def texts_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that appear on more than 2% of the pages from the same source."""
    cleaned_df = drop_boilerplate_lines(read_table(spark, sf_dir, "documents"))
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped")


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, sf_dir), MinMaxHash(shingle_words=2)
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and attention models, both trained with 10% held out."""
    vocabulary = load_standard_vocabulary()
    docs = read_documents(spark, sf_dir).select(
        "doc_id", "text", _in_fold(0, 10).alias("held_out"), row_key().alias("key")
    )
    word_counts = count_words(docs.filter("not held_out"))
    baseline = LookupTable(
        word_counts.score(docs)
        .select("key", "n_tokens", "n_known", "base_score")
        .distinct(),
        "baseline",
    )
    encoded_df = materialize(with_subwords(docs, vocabulary), "subwords")
    scored_df = train_language_model(
        encoded_df.filter("not held_out"), vocabulary
    ).score(encoded_df)
    joined_df = baseline.attach(scored_df, F.col("key")).withColumn(
        "train_tokens", F.lit(word_counts.tokens).cast("long")
    )
    return joined_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
