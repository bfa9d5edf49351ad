"""All credentials in these tests are fake, randomly generated strings."""

from __future__ import annotations

import random
import re
import string

import pytest

from retail_star.llm.jobs import secret_findings
from retail_star.llm.secret_scan import REDACTION, SecretScanner, frequent_words
from retail_star.llm.starter_findings import generate_starter_findings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    load_sample_texts,
)
from tests.support import collect_sorted_rows, sample_dir


def random_string(length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX = random_string(40, "0123456789abcdef")


@pytest.fixture(scope="module")
def scanner(spark):
    return SecretScanner.train(generate_starter_findings(spark))


def test_redacts_secrets_without_false_positives(spark, scanner, capsys):
    secret_cases = [
        ('😀 token = "{}" and more', HEX),
        ("export SERVICE_API_KEY={}\nnext", random_string(32)),
        ("mysql://admin:{}@db.internal/shop", random_string(14)),
        ("pasted {} by mistake", "ghp_" + random_string(36)),
        (
            "{}\n",
            f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(64)}\n{random_string(63)}=\n-----END RSA PRIVATE KEY-----",
        ),
        (generate_prose(1, 100_000) + " password: {}", random_string(12)),
    ]
    benign_texts = [
        f"fixed in commit {HEX}",
        'api_key = "your_api_key_here"',
        "password = '${DATABASE_PASSWORD}'",
        "Die Donaudampfschifffahrtsgesellschaft and INTERNATIONALIZATION!!",
        "order 4000123412341234 at https://shop.example/catalog/summer-dresses/2024",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents(
        spark,
        [
            *(template.format(secret) for template, secret in secret_cases),
            *benign_texts,
        ],
    )
    redacted_df = scanner.redact(docs)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == [
        *(template.format(REDACTION) for template, _ in secret_cases),
        *benign_texts,
    ]
    findings_df = scanner.find(docs)
    assert collect_sorted_rows(
        findings_df.where("is_secret").select("doc_id", "start", "candidate")
    ) == [
        (doc_id, template.index("{}"), secret)
        for doc_id, (template, secret) in enumerate(secret_cases)
    ]
    findings_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_accuracy_on_held_out_findings(spark, scanner):
    held_out_df = generate_starter_findings(spark, per_kind=40, seed=1).selectExpr(
        "monotonically_increasing_id() AS doc_id",
        """before || candidate || CASE WHEN before LIKE '%//%' THEN '@host' ELSE right(before, 1) END AS text""",
        "path",
        "is_secret",
    )
    redacted = scanner.redact(held_out_df, "path").toPandas()
    assert (
        redacted.text.str.contains(REDACTION, regex=False) == redacted.is_secret
    ).mean() > 0.97


def test_classifier_learns_path_features_from_labelled_findings(spark):
    findings_df = spark.range(200).selectExpr(
        "sha1(string(id)) AS candidate",
        "'key=' AS before",
        "string(NULL) AS after",
        "IF(id % 2 = 0, 'prod/.env', 'tests/data.py') AS path",
        "IF(id < 190, id % 2 = 0, NULL) AS is_secret",
    )
    docs = spark.sql(
        f"VALUES (1, 'a/.env', 'key={HEX}'), (2, 'a/tests/b', 'key={HEX}')"
    ).toDF("doc_id", "file", "text")
    trained_scanner = SecretScanner.train(findings_df, max_findings=100, n_trees=9)
    assert collect_sorted_rows(
        trained_scanner.find(docs, "file").select("doc_id", "is_secret")
    ) == [(1, True), (2, False)]
    assert (
        SecretScanner.train(findings_df.repartition(3), max_findings=100, n_trees=9)
        == trained_scanner
    )
    with pytest.raises(ValueError, match="both"):
        SecretScanner.train(findings_df.where("is_secret"))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, scanner):
    docs = make_documents(spark, [f"token={HEX} token={HEX}"] * 3, [5, 5, None])
    assert collect_sorted_rows(scanner.find(docs).select("doc_id", "start")) == [
        (None, 6),
        (None, 53),
        (5, 6),
        (5, 53),
    ]
    assert scanner.find(docs.limit(0)).count() == 0


def test_frequent_words_ranks_plain_words_by_count(spark):
    docs = make_documents(
        spark,
        [
            "the cat and the dog, and the a1b",
            "dog, dog, dog, of of of extraordinary",
            None,
        ],
    )
    assert frequent_words(docs, 10) == ["the", "and", "cat"]


def test_flags_exactly_the_secret_tokens_in_sample(spark):
    expected = [
        (doc_id, match.start(1), len(match[1]))
        for doc_id, text in sorted(load_sample_texts("sf0.01").items())
        for match in re.finditer(r'(?i)token = "([0-9a-f]{40})"', text)
    ]
    findings = secret_findings(spark, sample_dir("sf0.01")).collect()
    assert len(findings) > 10 * len(expected) > 0
    assert sorted(tuple(row)[:3] for row in findings if row.is_secret) == expected
