import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ledgerlake.llm import jobs
from ledgerlake.operators.staging import written
from tests.comparison import rows_of
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    make_random_text,
    split,
)


def store(docs, labels, data_dir) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    docs.sparkSession.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def get_stage_results(docs, data_dir: str) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(written(stage(docs.sparkSession, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_produces_expected_output(spark, tmp_path):
    # Synthetic documents: clean text, all-caps junk, a short text, an exact and a near duplicate, and a quoted passage.
    clean = {n: make_random_text(n, 200) for n in range(20)}
    low_quality = {n: make_random_text(n, 200).upper() for n in range(20, 40)} | {
        40: "too short"
    }
    duplicates = {41: clean[1], 42: clean[2] + " more"}
    overlapping = {
        43: f"{' '.join(split(clean[3])[50:110])} {make_random_text(43, 100)}"
    }
    texts = clean | low_quality | duplicates | overlapping
    docs = documents(spark, [(n, text, "ab"[n % 2]) for n, text in texts.items()])
    data_dir = store(docs, [(n, int(n < 20)) for n in range(8, 32)], tmp_path)

    filtered, doc_deduped, passage_deduped, mixed, tokenized = get_stage_results(
        docs, data_dir
    )
    assert dict(rows_of(filtered, "doc_id", "text")) == clean | duplicates | overlapping
    assert dict(rows_of(doc_deduped, "doc_id", "text")) == clean | overlapping
    assert dict(rows_of(passage_deduped, "doc_id", "text")) == clean | {
        43: make_random_text(43, 100)
    }
    word_counts = mixed.groupBy("source").agg(F.sum(size(F.split("text", " "))))
    assert rows_of(word_counts) == [("a", 4000), ("b", 2150)]
    assert mixed.filter("n_chars <> length(text)").isEmpty()
    decode = SentencePieceProcessor(model_file=jobs.default_tokenizer()).decode
    assert sorted(
        (row.doc_id, decode(row.token_ids)) for row in tokenized.collect()
    ) == rows_of(mixed, "doc_id", "text")


@pytest.mark.parametrize(
    "stage, n_rows", [*zip(dict(corpus_pipeline.STAGES).values(), (5, 8, 7, 12, 9))]
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, n_rows):
    docs = make_edge_case_documents(spark)
    result = written(stage(spark, docs, store(docs, [(1, None)], tmp_path)))
    assert result.count() == n_rows
    assert_columns_preserved(result)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(spark, store(documents(spark, []), [], tmp_path))
    assert result.count() == 0 and {"doc_id", "token_ids", "n_tokens"} <= set(
        result.columns
    )
