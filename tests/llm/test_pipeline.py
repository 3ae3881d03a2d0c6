import pytest
import sentencepiece
from pyspark.sql.functions import length

import corpus_pipeline
from pricewarden.llm.sentence_pieces import read_model
from pricewarden.sources.tables import create_literal_df
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    preserves_other_columns,
    needs_tokenizer,
    prose,
)
from tests.llm.test_toxicity import rude
from tests.support import index_by_key

pytestmark = needs_tokenizer

BENCHMARK_ITEM = prose(9000, 40)
# The email address is synthetic.
INJECTED_TEXTS = {
    500: prose(1, 120),
    501: apply_random_edits(prose(2, 120), 1, 2),
    502: f"{prose(502, 100)} {BENCHMARK_ITEM}",
    503: f"{prose(503, 50_000)} {BENCHMARK_ITEM}",
    504: "write to kim@example.org soon",
    505: None,
    506: "",
    None: "a row without id",
}


def write_inputs(spark, data_dir, texts: list[tuple]) -> list[tuple[str, str]]:
    docs_df = documents(spark, texts).withColumn("n_chars", length("text").cast("long"))
    labels = [(n, int(n % 5 == 0)) for n in range(200)] if texts else []
    tables = {
        "documents": docs_df,
        "labels": create_literal_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_literal_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return docs_df.dtypes


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, dict]:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: (prose if n % 5 else rude)(n, 120) for n in range(400)} | INJECTED_TEXTS
    input_dtypes = write_inputs(spark, data_dir, [*texts.items(), (3, texts[3])])
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    outputs = {
        name: spark.read.parquet(f"{data_dir}/out/{name}") for name in stage_names
    }
    assert all(df.dtypes == input_dtypes for df in list(outputs.values())[:-1])
    outputs["toxicity"] = outputs["toxicity"].distinct()
    return {name: index_by_key(df, "doc_id") for name, df in outputs.items()}


def test_each_filter_drops_only_its_target_rows(stages):
    non_toxic_ids = {n for n in range(400) if n % 5} | set(INJECTED_TEXTS)
    assert set(stages["toxicity"]) == non_toxic_ids
    assert set(stages["near_duplicates"]) == non_toxic_ids - {500, 501, 506}
    assert set(stages["decontamination"]) == non_toxic_ids - {500, 501, 502, 506}


def test_redaction_changes_only_pii(stages):
    before = stages["decontamination"]
    after = stages["personal_data"]
    assert [n for n in before if before[n] != after[n]] == [504]
    assert (after[504]["text"], after[504]["n_chars"]) == ("write to [EMAIL] soon", 21)
    assert preserves_other_columns(list(after.values()))


def test_redacted_texts_are_tokenized(stages):
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    expected = {
        n: tokenizer.encode(row["text"] or "")
        for n, row in stages["personal_data"].items()
    }
    assert {n: row["ids"] for n, row in stages["sentence_pieces"].items()} == expected
    assert all(row["lossless"] for row in stages["sentence_pieces"].values())


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
