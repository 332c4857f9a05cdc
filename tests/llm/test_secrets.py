"""Secret detection and redaction tests. All credentials in this module are fake."""

import base64
import hashlib
import random
import string
import uuid

from tests.llm.corpora import (
    LONG_TEXT,
    extra_columns_preserved,
    make_docs_df,
    make_edge_case_rows,
    with_extra_columns,
)
from tripflow.llm.secrets import find_secrets, redact_secrets


def make_fake_key(seed: int, length: int = 32) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def detect_secrets(spark, vocabulary, texts):
    rows = find_secrets(
        make_docs_df(spark, enumerate(texts)).coalesce(2), vocabulary
    ).collect()
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]


def test_detects_known_secret_patterns(spark, vocabulary):
    access_key = "AKIA" + "MADEUP00" * 2
    hex_key = "0123456789abcdef" * 2
    cases = {
        "\U0001f6b2 é PassWord = 'made-up'": [("assign", "made-up")],
        '"api_key":"a.b/c+d" secret=short': [("assign", "a.b/c+d")],
        "token=token: abcdefgh": [],
        "ſecret=abcdefgh toKen=abcdefgh token\t=abcdefgh": [],
        f"token={hex_key}": [("assign", hex_key), ("hex", hex_key)],
        f"{access_key[:-1]} {access_key} {hex_key[:23]} x{hex_key[:24]}": [
            ("access", access_key),
            ("hex", hex_key[:24]),
        ],
        f"{LONG_TEXT} passwd:abcdef": [("assign", "abcdef")],
    }
    spans_by_doc = detect_secrets(spark, vocabulary, cases)
    assert [
        [span for span in spans if span[0] != "random"] for spans in spans_by_doc
    ] == list(cases.values())


def test_detects_random_strings_by_tokenization(spark, vocabulary):
    keys = [make_fake_key(n, 20 + n % 40) for n in range(200)]
    keys += [
        base64.b64encode(random.Random(n).randbytes(32)).decode() for n in range(200)
    ]
    spans_by_doc = detect_secrets(
        spark, vocabulary, [f"Größe: use {key} to log in." for key in keys]
    )
    assert sum(
        spans == [("random", key)] for spans, key in zip(spans_by_doc, keys)
    ) >= 0.98 * len(keys)


def test_detects_long_single_case_keys(spark, vocabulary):
    alphabets = (string.ascii_lowercase, string.ascii_uppercase)
    keys = [
        "".join(random.Random(n).choices(alphabets[n % 2], k=24 + n % 40))
        for n in range(400)
    ]
    spans_by_doc = detect_secrets(
        spark, vocabulary, [f"use {key} to log in." for key in keys]
    )
    assert sum(
        spans == [("random", key)] for spans, key in zip(spans_by_doc, keys)
    ) >= 0.95 * len(keys)


def test_ignores_digests_and_identifiers(spark, vocabulary):
    digest = hashlib.sha256(b"made up").digest()
    non_secrets = [
        digest.hex().upper(),
        f"/orders/{uuid.UUID(bytes=digest[:16])}/items",
        f'integrity="sha256-{base64.b64encode(digest).decode()}"',
        f"checksum: {make_fake_key(1)}",
        f"data:image/png;base64,{make_fake_key(2, 400)}",
        "".join(random.Random(0).choices("ACGT", k=80)) + " " + "j" * 40,
        "rindfleischetikettierungsaufgaben lentokonesuihkuturbiinimoottori ANTIDISESTABLISHMENTARIANISM",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "getXMLHttpRequestUtf8Header MAX_QZX_RETRY_COUNT_2 usr/lib/x86_64-linux-gnu/libz",
        "Donaudampfschifffahrtsgesellschaft 4000123412341234 ------------------------",
    ]
    assert detect_secrets(spark, vocabulary, non_secrets) == [[]] * len(non_secrets)


def test_redaction_merges_overlapping_spans(spark, vocabulary):
    texts = [f"é token={'0a' * 16} and {make_fake_key(3)}.", "clean", None]
    rows = (
        find_secrets(make_docs_df(spark, enumerate(texts)), vocabulary)
        .select(redact_secrets())
        .collect()
    )
    assert [text for (text,) in rows] == [
        "é token=[secret] and [secret].",
        "clean",
        None,
    ]


def test_handles_edge_case_rows(spark, vocabulary):
    rows = find_secrets(
        with_extra_columns(
            make_docs_df(spark, make_edge_case_rows()).coalesce(2), "secrets"
        ),
        vocabulary,
    ).collect()
    assert [row.secrets for row in rows] == [[]] * len(
        make_edge_case_rows()
    ) and extra_columns_preserved(rows)
    assert find_secrets(make_docs_df(spark, []), vocabulary).collect() == []
