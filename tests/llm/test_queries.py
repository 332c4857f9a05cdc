"""Test the full-table queries on the sample corpus against SQL or plain Python reference implementations."""

import hashlib
import html
import re
import zlib
from collections import Counter, defaultdict
from statistics import mean

import duckdb
import pytest

from tests.llm.corpora import make_docs_df, read_parquet_rows, words_of
from tripflow.llm import queries, statements


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.texts_without_boilerplate, statements.TEXTS_WITHOUT_BOILERPLATE_SQL),
        (queries.duplicate_groups, statements.DUPLICATE_GROUPS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        result_df = query(spark, sample)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_document_shards(spark, sample):
    rows = sorted(queries.document_shards(spark, sample).collect())
    encoded_docs = [
        (doc["doc_id"], doc["text"].encode()) for doc in read_parquet_rows(sample)
    ]
    assert [row[:3] for row in rows] == sorted(
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded_docs
    )
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]


def test_page_texts(spark, sample):
    def extract_article_text(page_html):
        article_html = re.sub(
            r"</?(?:p|h1|br)>",
            " ",
            re.search(r"<article>(.*)</article>", page_html, re.S)[1],
        )
        return " ".join(html.unescape(re.sub(r"<[^>]*>", "", article_html)).split())

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_parquet_rows(sample, "pages")
    }
    rows = queries.page_texts(spark, sample).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_packed_pieces(spark, sample):
    sequence_lengths = defaultdict(int)
    packed_doc_lengths = defaultdict(int)
    expected_doc_lengths = {}
    for piece in (
        queries.packed_pieces(spark, sample).orderBy("sequence_id", "offset").collect()
    ):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        packed_doc_lengths[piece.doc_id] += piece.length
        expected_doc_lengths[piece.doc_id] = piece.doc_tokens
    assert packed_doc_lengths == expected_doc_lengths and len(
        packed_doc_lengths
    ) == len(read_parquet_rows(sample))
    assert (
        max(sequence_lengths.values()) == 1024
        and mean(sequence_lengths.values()) > 0.98 * 1024
    )


def test_document_languages(spark, sample):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(sample)}
    held_out_rows = (
        queries.document_languages(spark, sample).filter("held_out").collect()
    )
    assert {row.doc_id for row in held_out_rows} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert (
        mean(row.lang_pred == true_labels[row.doc_id] for row in held_out_rows) > 0.98
    )
    assert mean(row.rejected for row in held_out_rows) < 0.02


def test_secret_spans(spark, sample):
    rules = {
        "assign": (
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
            6,
        ),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, sample).collect()
    }
    for doc in read_parquet_rows(sample):
        matches = [
            (kind, m)
            for kind, (pattern, _) in rules.items()
            for m in re.finditer(pattern, doc["text"])
        ]
        spans = sorted(
            ((kind, *m.span()) for kind, m in matches if len(m[1]) >= rules[kind][1]),
            key=lambda s: s[1],
        )
        serialized_spans, counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert rows_by_id[doc["doc_id"]][1:] == (
            *(counts[kind] for kind in rules),
            digest,
            serialized_spans,
        )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake test credentials.
    cases = {
        "\U0001f6b2 é PassWord = 'made-up'": (1, 0, 0, "assign:4:23"),
        f"token={'0a' * 12}": (1, 0, 1, "assign:0:30,hex:6:30"),
        f'"api_key": "AKIA{"MADEUP00" * 2}"': (1, 1, 0, "assign:1:32,access:12:32"),
        "password = short": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    make_docs_df(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert [
        row[1:] for row in sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    ] == [
        (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
        for *counts, serialized_spans in cases.values()
    ]


def test_language_model_scores(spark, sample):
    rows = queries.language_model_scores(spark, sample).collect()
    expected = {
        doc["doc_id"]: len(words_of(doc["text"])) + 1
        for doc in read_parquet_rows(sample)
    }
    assert {row.doc_id: row.n_tokens for row in rows} == expected
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert all(row.held_out or row.n_known == row.n_tokens for row in rows)
    train_score, held_out_score = (
        mean(row.score / row.n_subwords for row in rows if row.held_out == is_held_out)
        for is_held_out in (False, True)
    )
    assert (
        held_out_score == pytest.approx(train_score, rel=0.05) and held_out_score > -2.2
    )
