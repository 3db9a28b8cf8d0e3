"""End-to-end corpus pipeline tests. All texts, toxic terms and credentials are synthetic."""

from collections import Counter
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from linkreel.llm import tokenizing
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, random_text
from tests.support import multiset, make_df, rows

LEAKED_TEXT = random_text("leak", 25)


def write_corpus(spark, folder, input_rows, labels) -> str:
    tables = {
        "documents": make_documents(spark, input_rows).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": make_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_df(
            spark, [(0, LEAKED_TEXT), (1, None)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path, monkeypatch):
    clean = [(doc_id, random_text(doc_id, 40)) for doc_id in range(80)]
    toxic = [
        (doc_id, f"{random_text(doc_id, 40)} grumblefart") for doc_id in range(100, 130)
    ]
    dirty = [
        (200, f"{clean[0][1]} more"),
        (201, f"so {LEAKED_TEXT}"),
        (202, "my token = madeup-value"),
    ]
    labels = [(row[0], int(row in toxic)) for row in clean[10:] + toxic[5:]]
    folder = write_corpus(
        spark, tmp_path, [*EDGE_CASE_ROWS, *clean, *toxic, *dirty], labels
    )

    stage_inputs = {}

    def capture_input(name, stage):
        return name, lambda session, docs, path: stage(
            session, stage_inputs.setdefault(name, docs), path
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [capture_input(*s) for s in corpus_pipeline.STAGES]
    )
    sequences = corpus_pipeline.run(spark, folder).collect()

    assert len({docs.schema.simpleString() for docs in stage_inputs.values()}) == 1
    stage_rows = [rows(docs, "doc_id", "text") for docs in stage_inputs.values()]
    assert [before - after for before, after in zip(stage_rows, stage_rows[1:])] == [
        multiset(*toxic),
        multiset(dirty[0], EDGE_CASE_ROWS[4]),
        multiset(dirty[1]),
        multiset(dirty[2]),
    ]
    assert ("my token = [REDACTED]", 21) in rows(
        stage_inputs["packing"], "text", "n_chars"
    )

    tokenizer = Tokenizer.from_file(tokenizing.default_tokenizer())
    assert Counter(
        (doc_id, *np.frombuffer(row.ids, "<u4")[end - length : end].tolist())
        for row in sequences
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths)
        )
    ) == Counter(
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for doc_id, text in stage_rows[-1].elements()
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    sequences = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert sequences.collect() == [] and "doc_ids" in sequences.columns
