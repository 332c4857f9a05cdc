import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, build_shingles, words_of
from tripflow.llm.frames import LookupTable, with_group_row_number
from tripflow.llm.texts import (
    BATCH_BYTES,
    apply_text_kernel,
    shingle_hashes,
    iter_slices,
    split_words,
    configure_arrow_batch_size,
)

TEXTS = [
    text or "" for text in [*EDGE_CASE_TEXTS, " One  two\nTWO ", "a b a b a b a b"]
]


def test_slices_respect_byte_limit_and_preserve_all_texts():
    slices = list(iter_slices(pa.array(TEXTS)[1:], 20))
    assert [text for text_slice in slices for text in text_slice.to_pylist()] == TEXTS[
        1:
    ]
    assert all(
        len(text_slice) == 1 or len("".join(text_slice.to_pylist()).encode()) <= 20
        for text_slice in slices
    )


def test_words_and_shingles_match_reference_implementation():
    words = split_words(pa.array(TEXTS))
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    assert [
        decoded_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == [words_of(text) for text in TEXTS]
    for width in (1, 2, 5):
        offsets, hashes = shingle_hashes(pa.array(TEXTS), width)
        shingle_counts = [
            len(set(hashes[start:end])) for start, end in zip(offsets, offsets[1:])
        ]
        assert shingle_counts == [len(build_shingles(text, width)) for text in TEXTS]


def test_kernel_receives_invalid_utf8_as_replacement_characters(spark):
    # The bytes are intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql("select cast(X'61FF62' as string) as text")
    assert (
        invalid_utf8_df.select(
            apply_text_kernel(lambda texts: texts, "string")
        ).first()[0]
        == "a�b"
    )


def test_lookup_join_salts_hot_key_across_partitions(spark, no_broadcasts, configure):
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(60_000).withColumn("group", F.expr("if(id % 3 = 0, 0, id)"))
    lookup = LookupTable(
        spark.range(30_000).selectExpr("id", "id + 1 as value"), "values"
    )
    joined_df = lookup.attach(
        skewed_df, F.col("group"), spread_by=F.col("id")
    ).withColumn("task", F.spark_partition_id())
    partition_counts = (
        joined_df.groupBy("task")
        .agg(F.count_if(F.expr("value <=> if(group < 30000, group + 1, null)")))
        .collect()
    )
    assert (
        sum(correct_count for _, correct_count in partition_counts)
        == joined_df.count()
        == 60_000
    )
    assert max(
        correct_count for _, correct_count in partition_counts
    ) < 1.5 * 60_000 / len(partition_counts)


def test_group_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(3000).withColumn("group", F.expr("if(id % 3 = 0, -1, id % 7)"))
    ranked_rows = sorted(with_group_row_number(df, "rank", "group", ["id"]).collect())
    assert ranked_rows == sorted(
        with_group_row_number(df.repartition(5), "rank", "group", ["id"]).collect()
    )
    for group in range(-1, 7):
        ranks = sorted(row.rank for row in ranked_rows if row.group == group)
        assert ranks == list(range(len(ranks)))


def test_arrow_batch_size_is_set_unless_already_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session = spark.newSession()
    configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == str(BATCH_BYTES)
    session.conf.set(config_key, "1m")
    configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == "1m"
