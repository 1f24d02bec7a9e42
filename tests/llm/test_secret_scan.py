"""Tests for secret scanning. All credentials are fake, and most are generated from a seed."""

import random
import re
import string

import pytest
from pyspark.sql.functions import col, explode, expr

from tests.building import make_df
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tillcast.llm import queries, recipe
from tillcast.llm.secret_examples import generate_seed_findings
from tillcast.llm.secret_features import candidate_features
from tillcast.llm.secret_scan import (
    MASK,
    mask_secrets,
    scan_secrets,
    train_secret_forest,
)
from tillcast.sources import warehouse


def random_string(
    size: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(size).choices(alphabet, k=size))


def make_pem_block(label: str, headers: str) -> str:
    return f"-----BEGIN {label}-----\n{headers}\n{random_string(64)}\n{random_string(22)}==\n-----END {label}-----"


HEX_TOKEN = random_string(40, "0123456789abcdef")
SECRET_CASES = [
    ('é token = "{}"', HEX_TOKEN),
    ("export AWS_SECRET_ACCESS_KEY={}", random_string(40)),
    ("password={}", random_string(17, string.digits) + "c"),
    ("use {} today", "ghp_" + random_string(36)),
    ("(see {})", "AKIA" + random_string(16, string.ascii_uppercase + "234567")),
    (
        "curl -H 'Authorization: Bearer {}'",
        f"eyJ{random_string(20)}.{random_string(30)}.{random_string(25)}",
    ),
    ("mysql://root:{}@db.invalid/shop", "Tr0ub4dor&3"),
    ('{{"password": "{}"}}', "vK9!qmzw2"),
    (
        "{}",
        f"-----BEGIN PRIVATE KEY-----\n{random_string(64)}\n{random_string(63)}\n-----END PRIVATE KEY-----",
    ),
    (
        "{}",
        make_pem_block(
            "RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,3F17F5\n"
        ),
    ),
    ("{}", make_pem_block("PGP PRIVATE KEY BLOCK", "Version: made up v1.0\n")),
    ("db:\n  password: {}\n", "vK9qmzw2x"),
    ("[db]\r\npasswd = {}\r\n", "vK9!qm@w2"),
    ("['password' => '{}']", "vK9qmzw2x"),
    ('password     =   "{}"', "vK9qmzw2x"),
    ("redis://:{}@cache.invalid", "vK9qmzw2x"),
    ("url: mysql://root:{}@db.invalid\n", "vK9qmzw2x"),
]
NON_SECRET_CASES = [
    f"fixed in commit {HEX_TOKEN}",
    f'"integrity": "sha512-{random_string(60)}"',
    'api_key = "your_api_key_here"',
    'token = "${ACCESS_TOKEN}"',
    'password = "xxxxxxxxxxxx"',
    "new AbstractRequestHandlerFactory()",
    "order 4000123412341234 of +1-555-0100-0199",
    "see https://docs.invalid/library/reference/index?page=overview",
    "image: python3.12-slim\n",
    "host = 192.0.2.17\n",
    "contact: kim42@mail.invalid\n",
    "released: 2024-05-06\n",
    "author: kim42lee\n",
]


@pytest.fixture(scope="module")
def forest(spark):
    return recipe.train_default_secret_forest(spark)


def test_accuracy_on_held_out_findings(spark, forest):
    held_out_df = generate_seed_findings(spark, 1200).subtract(
        generate_seed_findings(spark)
    )
    features = candidate_features(*map(col, ["value", "before", "after", "path"]))
    scored_df = held_out_df.withColumn("features", features).withColumn(
        "score", expr(forest.sql)
    )
    accuracy_df = scored_df.groupBy("is_secret").agg(
        expr("avg(int((score >= 0.5) = is_secret))")
    )
    assert min(accuracy for _, accuracy in accuracy_df.collect()) > 0.97


def test_locates_and_masks_secrets_without_false_positives(spark, forest):
    secret_texts = [
        f"{prose(1)} {template.format(value)} {prose(2)}"
        for template, value in SECRET_CASES
    ]
    docs = documents(
        spark,
        [
            *secret_texts,
            *(f"{prose(1)} {text} {prose(2)}" for text in NON_SECRET_CASES),
        ],
    )
    rows = scan_secrets(docs, forest).orderBy("doc_id").collect()
    detected_secrets = [
        [row.text[start:][:length] for start, length, _ in row.secrets] for row in rows
    ]
    assert detected_secrets == [[value] for _, value in SECRET_CASES] + [[]] * len(
        NON_SECRET_CASES
    )
    assert all(row.n_candidates > 0 for row in rows)
    for row, values in zip(rows, detected_secrets):
        assert row.masked == (row.text.replace(values[0], MASK) if values else row.text)


def test_borderline_candidate_classification_depends_on_file_path(spark, forest):
    rows = [
        ('password = "mosarit7"', path)
        for path in ("deploy/app.ini", "tests/test_db.py")
    ]
    scanned_df = scan_secrets(
        make_df(spark, "text string, file string", rows), forest, path_col="file"
    )
    assert [len(row.secrets) for row in scanned_df.orderBy("file").collect()] == [1, 0]


def test_handles_text_with_many_candidates(spark, forest):
    line = f'commit {HEX_TOKEN} sets token = "{HEX_TOKEN[::-1]}"\n'
    [row] = scan_secrets(
        documents(spark, [line * 3000 + "A" * 200_000]), forest
    ).collect()
    expected = [match.start() for match in re.finditer(HEX_TOKEN[::-1], row.text)]
    assert [span.start for span in row.secrets] == expected


def test_scans_sample_documents_without_python_udfs_or_shuffle(spark, data_dir, capsys):
    findings_df = queries.secret_findings(spark, data_dir)
    offsets_by_doc = {
        row.doc_id: [span.start for span in row.secrets]
        for row in findings_df.collect()
    }
    for doc_id, text, *_ in warehouse.read(spark, data_dir, "documents").collect():
        prefix_matches = re.finditer(r'(?i)token = "(?=[0-9a-f]{40}")', text or "")
        assert offsets_by_doc[doc_id] == [match.end() for match in prefix_matches]
    findings_df.explain()
    assert not re.search("Python|Arrow|Exchange|ExistingRDD", capsys.readouterr().out)


def test_filtering_findings_does_not_recompute_scan(spark, data_dir, forest, capsys):
    scanned_df = scan_secrets(warehouse.read(spark, data_dir, "documents"), forest)
    scanned_df.filter("size(secrets) > 0").select(explode("secrets")).explain()
    assert capsys.readouterr().out.count("regexp_extract_all(coalesce(text") == 1


def test_handles_edge_case_rows_and_empty_input(spark, forest):
    docs = make_edge_case_documents(spark)
    masked_df = mask_secrets(docs, forest, path_col="source", length_col="n_chars")
    assert masked_df.dtypes == docs.dtypes and masked_df.collect() == docs.collect()
    assert all(row.masked == row.text for row in scan_secrets(docs, forest).collect())
    assert scan_secrets(documents(spark, []), forest).collect() == []


@pytest.mark.parametrize(("reviewed", "found"), [("false", 1), ("NOT is_secret", 0)])
def test_training_on_no_findings_or_only_false_positives(spark, reviewed, found):
    forest = train_secret_forest(generate_seed_findings(spark, 5).filter(reviewed))
    assert (
        len(scan_secrets(documents(spark, [HEX_TOKEN]), forest).first().secrets)
        == found
    )
