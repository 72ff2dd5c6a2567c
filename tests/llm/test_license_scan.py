import random
import re

import pytest

from ledgerlake.llm import jobs
from ledgerlake.llm.license_scan import scan_licenses
from ledgerlake.llm.license_templates import TEMPLATES, Template
from ledgerlake.plans.inputs import read
from tests.comparison import rows_of
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    make_random_text,
)

LICENSE_NOTICES = {template.name: template.text for template in TEMPLATES}
LICENSE_FAMILIES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def expected_family_mentions(doc_id: int, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    mentions = {
        pos: label
        for phrase, label in LICENSE_FAMILIES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(mentions.values())))
    return (
        doc_id,
        len(words),
        len(mentions),
        min(mentions, default=None),
        max(mentions, default=None),
        labels,
    )


def test_notice_matching_tolerates_comment_markers_and_edits_but_requires_key_phrase(
    spark,
):
    # The file headers and their edits are synthetic.
    grant = LICENSE_NOTICES["mit-grant"]
    texts = [
        "/* Copyright 2020 Nobody\n * " + grant.upper().replace(", ", ",\n * "),
        grant.replace("any person", "any kind and honest person").replace(
            "merge, ", ""
        ),
        grant.replace("without restriction", "with restrictions"),
        "Permission is hereby granted to park here, without restriction.",
        " ".join(reversed(grant.split())),
        f"{make_random_text(1, 30_000)} {LICENSE_NOTICES['bsd-grant']}. All rights reserved.",
    ]
    rows = scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [row.labels for row in rows] == [
        ["mit"],
        ["mit"],
        [],
        [],
        [],
        ["bsd", "rights-reserved"],
    ]
    assert rows[0].matches == [(3, "mit-grant", "mit", 1.0)]
    assert len(rows[1].matches) == 1 and 0.9 < rows[1].score < 1
    assert rows[2].score == 0 and rows[5].matches[0].first_word == 30_000


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, []), [Template("own", "own", "free to use", ("not free",))]
        )


def test_handles_edge_case_rows(spark):
    scanned = scan_licenses(make_edge_case_documents(spark))
    assert [n_words for _, n_words in rows_of(scanned, "doc_id", "n_words")] == [
        80,
        80,
        0,
        0,
        0,
        60_000,
        1,
        80,
        80,
    ]
    assert rows_of(scanned, "labels", "score") == [([], 0.0)] * 9
    assert_columns_preserved(scanned, "n_words", "score")
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_finds_all_license_family_mentions(spark, medium_tables, tmp_path):
    rng = random.Random(0)
    fragments = [
        "MIT",
        "mit ",
        "License",
        "license.",
        "apache-",
        "general public ",
        "é",
        "_",
        "İ",
        "2",
    ]
    texts = [
        (-n, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for n in range(1, 500)
    ] + [(-500, None)]
    texts += rows_of(read(spark, medium_tables, "documents"), "doc_id", "text")
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = jobs.license_mentions(spark, str(tmp_path))
    assert rows_of(result, *BASE_COLUMNS) == sorted(
        expected_family_mentions(*row) for row in texts
    )
    assert all(
        {*row.base_labels.split(",")} <= {"", *row.labels.split(",")}
        for row in result.collect()
    )
    assert not result.filter("labels = 'cc-by-nc' AND score = 1").isEmpty()
