"""End-to-end pipeline tests on a corpus with injected defects, edge-case rows and empty input."""

from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from logloom.sources.scratch import materialize
from tests.builders import make_df
from tests.llm.brute_force import encode_text
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    generate_prose,
    collect_dicts,
)

# An insult made up for this test.
TOXIC_WORD = "snotwick"


def write_corpus(data_dir: Path, docs_df: DataFrame, labels: list[tuple]) -> str:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    make_df(docs_df.sparkSession, "doc_id BIGINT, toxic INT", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted() -> list[str]:
    """Return texts where 0-19 are toxic, 100 and 101 are (near-)duplicates of 99, and 97 and 98 share a 51-word passage."""
    random = Random(3)
    texts = [
        f"{generate_prose(random, 70)} {TOXIC_WORD * (n < 20)} {generate_prose(random, 70)}"
        for n in range(100)
    ]
    passage = generate_prose(random, 51)
    texts[97], texts[98] = f"{texts[97]}\n{passage}", f"{passage} {texts[98]}"
    return [*texts, texts[99], texts[99] + " more"]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, planted):
    edge_case_df = edge_case_documents(spark)
    renumbered_df = edge_case_df.withColumn("doc_id", edge_case_df.doc_id + 1_000)
    docs_df = documents(spark, planted).unionByName(
        renumbered_df, allowMissingColumns=True
    )
    data_dir = write_corpus(tmp_path, docs_df, [(n, int(n < 20)) for n in range(5, 90)])
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == edge_case_df.columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        outputs.append(collect_dicts(docs_df))

    non_toxic, deduplicated, trimmed = (
        {row["doc_id"]: row["text"] for row in rows} for rows in outputs[:3]
    )
    edge_case_ids = {row.doc_id for row in renumbered_df.collect()}
    assert non_toxic.keys() == {*range(20, 102), *edge_case_ids}
    assert deduplicated.keys() == trimmed.keys() == {*range(20, 100), *edge_case_ids}
    assert [n for n in range(20, 100) if trimmed[n] != planted[n]] == [97, 98]
    assert trimmed[97] == planted[97].partition("\n")[0] + "\n"
    assert all(
        row["n_chars"] == len(row["text"])
        for row in outputs[2]
        if row["text"] is not None
    )

    mixture_rows, sequences = outputs[3:]
    assert_extra_columns_preserved(
        [row for row in mixture_rows if row["doc_id"] in edge_case_ids]
    )
    assert len(mixture_rows) > len({row["doc_id"] for row in mixture_rows})
    packed_tokens = np.frombuffer(b"".join(row["ids"] for row in sequences), "<u4")
    assert sorted(packed_tokens) == sorted(
        token for row in mixture_rows for token in [*encode_text(row["text"]), 1]
    )
    assert max(row["n_tokens"] for row in sequences) <= 2048

    end_to_end_rows = collect_dicts(corpus_pipeline.run(spark, data_dir))
    assert sorted(
        np.frombuffer(b"".join(row["ids"] for row in end_to_end_rows), "<u4")
    ) == sorted(packed_tokens)
    assert sorted(row["n_tokens"] for row in end_to_end_rows) == sorted(
        row["n_tokens"] for row in sequences
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        collect_dicts(
            corpus_pipeline.run(spark, write_corpus(tmp_path, documents(spark, []), []))
        )
        == []
    )
